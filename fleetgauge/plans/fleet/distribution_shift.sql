-- uses: valid_readings
WITH both_months AS (
    SELECT location, parameter, ts_month, value, 1 AS is_new FROM valid_readings
    UNION ALL
    SELECT location, parameter, (ts_month + INTERVAL 1 MONTH)::DATE, value, 0 FROM valid_readings
), fractions AS (
    SELECT *, sum(is_new) OVER up_to / sum(is_new) OVER whole
              - sum(1 - is_new) OVER up_to / sum(1 - is_new) OVER whole AS difference
    FROM both_months
    WHERE location IS NOT NULL
    WINDOW whole AS (PARTITION BY location, parameter, ts_month), up_to AS (whole ORDER BY value)
)
SELECT location, parameter, ts_month, sum(is_new)::BIGINT AS readings_count,
       sum(1 - is_new)::BIGINT AS previous_count, max(abs(difference)) AS ks_distance
FROM fractions
GROUP BY location, parameter, ts_month
HAVING readings_count > 0 AND previous_count > 0
