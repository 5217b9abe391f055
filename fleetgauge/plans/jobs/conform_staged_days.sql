SELECT sensor_id, ts_date, NULL::DATE AS ts_month, location, NULL::DOUBLE AS "current", humidity, noise,
       NULL::DOUBLE AS "offset", pressure, temperature, vibration, any_bad,
       NULL::BIGINT AS good_streak_days, NULL::DOUBLE AS prev_current, NULL::DOUBLE AS delta_current,
       NULL::DOUBLE AS mean_7r_current, NULL::DOUBLE AS prev_humidity, NULL::DOUBLE AS delta_humidity,
       NULL::DOUBLE AS mean_7r_humidity, NULL::DOUBLE AS prev_noise, NULL::DOUBLE AS delta_noise,
       NULL::DOUBLE AS mean_7r_noise, NULL::DOUBLE AS prev_offset, NULL::DOUBLE AS delta_offset,
       NULL::DOUBLE AS mean_7r_offset, NULL::DOUBLE AS prev_pressure, NULL::DOUBLE AS delta_pressure,
       NULL::DOUBLE AS mean_7r_pressure, NULL::DOUBLE AS prev_temperature,
       NULL::DOUBLE AS delta_temperature, NULL::DOUBLE AS mean_7r_temperature,
       NULL::DOUBLE AS prev_vibration, NULL::DOUBLE AS delta_vibration, NULL::DOUBLE AS mean_7r_vibration,
       repeat([NULL::DOUBLE], 7) AS mo_avg, repeat([NULL::DOUBLE], 7) AS mo_std,
       repeat([NULL::DOUBLE], 7) AS mo_min, repeat([NULL::DOUBLE], 7) AS mo_max,
       repeat([NULL::DOUBLE], 7) AS mo_pct_bad, repeat([NULL::BIGINT], 7) AS mo_count,
       NULL::BIGINT AS total_readings, NULL::BIGINT AS total_bad, NULL::DOUBLE AS total_pct_bad,
       NULL::DATE AS first_seen_date, NULL::DATE AS last_seen_date, NULL::BIGINT AS distinct_locations,
       NULL::BIGINT AS distinct_parameters, NULL::INT AS days_active, NULL::BIGINT AS bad_cum
FROM staged_days
WHERE length(sensor_id) <= 50 AND ts_date IS NOT NULL AND coalesce(length(location), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_date ORDER BY row_id) = 1
