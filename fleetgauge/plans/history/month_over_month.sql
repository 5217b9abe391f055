-- uses: valid_readings
WITH months AS (
    SELECT sensor_id, parameter, ts_month, avg(value) AS avg_value, avg(is_bad) AS pct_bad
    FROM valid_readings
    GROUP BY ALL
)
SELECT m.*, m.avg_value - p.avg_value AS month_change, m.pct_bad - p.pct_bad AS pct_bad_change,
       m.avg_value - y.avg_value AS year_change
FROM months m
LEFT JOIN months p
    ON p.sensor_id = m.sensor_id AND p.parameter = m.parameter AND p.ts_month = m.ts_month - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.sensor_id = m.sensor_id AND y.parameter = m.parameter AND y.ts_month = m.ts_month - INTERVAL 1 YEAR
