-- The greatest valid value of each sensor, parameter and day.
-- uses: valid_readings
SELECT sensor_id, parameter, ts_date, max(value) AS peak
FROM valid_readings
GROUP BY ALL
