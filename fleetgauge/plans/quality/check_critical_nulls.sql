SELECT count(*) AS total_rows,
       sum((sensor_id IS NULL)::INT)::BIGINT AS null_sensor_id,
       sum((ts_date IS NULL)::INT)::BIGINT AS null_date,
       sum((location IS NULL)::INT)::BIGINT AS null_location,
       CASE greatest(null_sensor_id, null_date, null_location) WHEN 0 THEN 'PASS' ELSE 'FAIL' END
           AS integrity_status
FROM staged_days
