SELECT count(*) AS total_rows, count(DISTINCT sensor_id) AS unique_sensors,
       count(DISTINCT location) AS unique_locations,
       CASE WHEN total_rows > 0 AND unique_sensors > 0 THEN 'PASS' ELSE 'FAIL' END AS completeness_status
FROM staged_days
