-- uses: flat_features
SELECT nullif(sensor_id, '') AS sensor_id, ts_date, nullif(location, '') AS location, any_bad,
       good_streak_days, temperature, delta_temperature, pressure, delta_pressure, humidity,
       mean_7r_humidity, vibration, mean_7r_vibration, noise, prev_noise, "current", mean_7r_current
FROM flat_features
WHERE any_bad = 1
