-- uses: valid_readings
SELECT CASE grouping(location, ts_month)
           WHEN 0 THEN 'location_month' WHEN 1 THEN 'location' WHEN 2 THEN 'month' ELSE 'all' END AS grain,
       parameter, location, ts_month, count(*) AS readings_count, count(DISTINCT sensor_id) AS sensors,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, avg(is_bad) AS pct_bad
FROM valid_readings
GROUP BY parameter, CUBE (location, ts_month)
