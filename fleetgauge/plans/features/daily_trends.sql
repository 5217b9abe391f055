-- uses: daily_wide
SELECT sensor_id, ts_date, noise, vibration, humidity, pressure, "current", temperature, "offset",
       lag(noise) OVER days AS prev_noise,
       noise - lag(noise) OVER days AS delta_noise,
       avg(noise) OVER last_seven AS mean_7r_noise,
       lag(vibration) OVER days AS prev_vibration,
       vibration - lag(vibration) OVER days AS delta_vibration,
       avg(vibration) OVER last_seven AS mean_7r_vibration,
       lag(humidity) OVER days AS prev_humidity,
       humidity - lag(humidity) OVER days AS delta_humidity,
       avg(humidity) OVER last_seven AS mean_7r_humidity,
       lag(pressure) OVER days AS prev_pressure,
       pressure - lag(pressure) OVER days AS delta_pressure,
       avg(pressure) OVER last_seven AS mean_7r_pressure,
       lag("current") OVER days AS prev_current,
       "current" - lag("current") OVER days AS delta_current,
       avg("current") OVER last_seven AS mean_7r_current,
       lag(temperature) OVER days AS prev_temperature,
       temperature - lag(temperature) OVER days AS delta_temperature,
       avg(temperature) OVER last_seven AS mean_7r_temperature,
       lag("offset") OVER days AS prev_offset,
       "offset" - lag("offset") OVER days AS delta_offset,
       avg("offset") OVER last_seven AS mean_7r_offset
FROM daily_wide
WINDOW days AS (PARTITION BY sensor_id ORDER BY ts_date),
       last_seven AS (PARTITION BY sensor_id ORDER BY ts_date ROWS 6 PRECEDING)
