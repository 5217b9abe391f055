-- The greatest valid value of each sensor and parameter at a location on a day.
-- uses: valid_readings
SELECT location, ts_date, parameter, sensor_id, max(value) AS peak
FROM valid_readings
WHERE location IS NOT NULL
GROUP BY ALL
