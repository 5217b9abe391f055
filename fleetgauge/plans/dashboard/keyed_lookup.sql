-- uses: feature_table
SELECT *
FROM feature_table
WHERE length(sensor_id) <= 50 AND coalesce(length(location), 0) <= 100
  AND sensor_id IN (SELECT sensor_id FROM view_requests)
