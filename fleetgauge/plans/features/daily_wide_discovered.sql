-- uses: clean_readings
SELECT sensor_id, ts_date, parameter, max(value) AS max_value
FROM clean_readings
WHERE parameter <> '' AND value IS NOT NULL
GROUP BY ALL
