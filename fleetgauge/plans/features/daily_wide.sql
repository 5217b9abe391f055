-- uses: clean_readings
SELECT sensor_id, ts_date, ts_month, min(location) AS location,
       max(value) FILTER (parameter = 'Current') AS "current",
       max(value) FILTER (parameter = 'Humidity') AS humidity,
       max(value) FILTER (parameter = 'Noise') AS noise,
       max(value) FILTER (parameter = 'Offset') AS "offset",
       max(value) FILTER (parameter = 'Pressure') AS pressure,
       max(value) FILTER (parameter = 'Temperature') AS temperature,
       max(value) FILTER (parameter = 'Vibration') AS vibration,
       max(value) FILTER (parameter = 'Voltage') AS voltage,
       max(is_bad) AS any_bad
FROM clean_readings
GROUP BY sensor_id, ts_date, ts_month
