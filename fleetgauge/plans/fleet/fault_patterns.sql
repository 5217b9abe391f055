-- uses: valid_readings
WITH RECURSIVE faults AS (
    SELECT DISTINCT sensor_id, ts_date, parameter FROM valid_readings WHERE is_bad = 1
), patterns AS (
    SELECT *, parameter AS pattern, 1 AS pattern_size FROM faults
    UNION ALL
    SELECT f.*, pattern || '+' || f.parameter, pattern_size + 1
    FROM patterns p
    JOIN faults f ON f.sensor_id = p.sensor_id AND f.ts_date = p.ts_date AND f.parameter > p.parameter
)
SELECT *
FROM (SELECT pattern, pattern_size, count(*) AS fault_days,
             count(*) / (SELECT count(DISTINCT (sensor_id, ts_date)) FROM faults) AS support
      FROM patterns
      GROUP BY pattern, pattern_size)
WHERE support >= 0.01
