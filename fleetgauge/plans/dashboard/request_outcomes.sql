-- uses: daily_wide
WITH requests AS (
    SELECT request_id, sensor_id, coalesce(row_limit, 1000) AS most,
           most BETWEEN 1 AND 10000 AND coalesce(sensor_id, '') <> '' AS is_valid
    FROM view_requests
), days AS (
    SELECT sensor_id, ts_date, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date) AS day_no
    FROM daily_wide
)
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'INVALID' WHEN count(ts_date) = 0 THEN 'NOT_FOUND' ELSE 'OK' END AS outcome,
       count(ts_date) AS rows_served, min(ts_date) AS first_date, max(ts_date) AS last_date
FROM requests r
LEFT JOIN days d ON d.sensor_id = r.sensor_id AND day_no <= CASE WHEN is_valid THEN most ELSE 0 END
GROUP BY request_id, is_valid
