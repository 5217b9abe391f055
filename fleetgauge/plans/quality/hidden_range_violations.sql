-- uses: clean_readings
SELECT sensor_id, ts_date, parameter, count(*) AS readings_count,
       count(*) FILTER (value NOT BETWEEN low AND high) AS violations,
       min(value) AS min_value, max(value) AS max_value, max(value) BETWEEN low AND high AS hidden
FROM clean_readings
JOIN (VALUES ('Temperature', -50, 150), ('Humidity', 0, 100), ('Pressure', 0, 2000),
             ('Vibration', 0, 'NaN'::DOUBLE)) limits (parameter, low, high) USING (parameter)
WHERE value IS NOT NULL
GROUP BY sensor_id, ts_date, parameter, low, high
HAVING violations > 0
