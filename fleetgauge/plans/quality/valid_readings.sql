-- uses: clean_readings
SELECT sensor_id, ts_date, ts_month, location, parameter, value, status, is_bad
FROM clean_readings
WHERE sensor_id <> '' AND isfinite(value)
  AND CASE parameter WHEN 'Temperature' THEN value BETWEEN -50 AND 150
                     WHEN 'Humidity' THEN value BETWEEN 0 AND 100
                     WHEN 'Pressure' THEN value BETWEEN 0 AND 2000
                     WHEN 'Vibration' THEN value >= 0
                     ELSE parameter IN ('Offset', 'Noise', 'Voltage', 'Current') END
