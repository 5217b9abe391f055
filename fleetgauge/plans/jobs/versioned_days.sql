SELECT *, lead(delivered_at) OVER (PARTITION BY sensor_id, ts_date ORDER BY delivered_at, row_id) AS valid_to
FROM staged_days
WHERE sensor_id IS NOT NULL AND ts_date IS NOT NULL
QUALIFY valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01'
