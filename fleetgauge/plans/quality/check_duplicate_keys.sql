SELECT sensor_id, ts_date, count(*) AS row_count, count(DISTINCT delivery_id) AS deliveries,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM staged_days
GROUP BY sensor_id, ts_date
HAVING count(*) > 1
