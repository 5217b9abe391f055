-- uses: flat_features
SELECT row_number() OVER (ORDER BY temperature DESC NULLS LAST, sensor_id NULLS LAST, ts_date) AS row_no,
       count(*) OVER () AS total_rows, (count(*) OVER () + 99) // 100 AS total_pages,
       sensor_id, ts_date, location, any_bad, good_streak_days, temperature, delta_temperature, pressure,
       delta_pressure, humidity, mean_7r_humidity, vibration, mean_7r_vibration, noise, prev_noise,
       "current", mean_7r_current
FROM flat_features
QUALIFY row_no BETWEEN 201 AND 300
