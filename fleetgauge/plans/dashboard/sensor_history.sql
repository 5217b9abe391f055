-- uses: served_days
SELECT *
FROM served_days
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date) <= 1000
