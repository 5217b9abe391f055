-- uses: flat_features
SELECT sensor_id, ts_date, location, CASE any_bad WHEN 1 THEN 'Bad' ELSE 'Good' END AS status,
       coalesce(good_streak_days, 0) AS good_streak_days,
       rounded[1] AS temperature, rounded[2] AS delta_temperature, rounded[3] AS pressure,
       rounded[4] AS delta_pressure, rounded[5] AS humidity, rounded[6] AS mean_7r_humidity,
       rounded[7] AS vibration, rounded[8] AS mean_7r_vibration, rounded[9] AS noise,
       rounded[10] AS prev_noise, rounded[11] AS "current", rounded[12] AS mean_7r_current
FROM (SELECT *, list_transform(
          [temperature, delta_temperature, pressure, delta_pressure, humidity, mean_7r_humidity, vibration,
           mean_7r_vibration, noise, prev_noise, "current", mean_7r_current],
          lambda x: coalesce(round(try_cast(x AS DECIMAL(38, 9)), 2)::DOUBLE, x)) AS rounded
      FROM flat_features)
