-- Each day with its served columns as the lower-case text that a search looks at.
-- uses: flat_features
SELECT *, [lower(sensor_id), lower(location), ts_date::TEXT, ts_month::TEXT,
           first_seen_date::TEXT, last_seen_date::TEXT] || list_transform(
    ["current", humidity, noise, "offset", pressure, temperature, vibration, any_bad, good_streak_days,
     prev_current, delta_current, mean_7r_current, prev_humidity, delta_humidity, mean_7r_humidity,
     prev_noise, delta_noise, mean_7r_noise, prev_offset, delta_offset, mean_7r_offset, prev_pressure,
     delta_pressure, mean_7r_pressure, prev_temperature, delta_temperature, mean_7r_temperature,
     prev_vibration, delta_vibration, mean_7r_vibration, mo_avg_current, mo_std_current, mo_min_current,
     mo_max_current, mo_pct_bad_current, mo_count_current, mo_avg_humidity, mo_std_humidity,
     mo_min_humidity, mo_max_humidity, mo_pct_bad_humidity, mo_count_humidity, mo_avg_noise, mo_std_noise,
     mo_min_noise, mo_max_noise, mo_pct_bad_noise, mo_count_noise, mo_avg_offset, mo_std_offset,
     mo_min_offset, mo_max_offset, mo_pct_bad_offset, mo_count_offset, mo_avg_pressure, mo_std_pressure,
     mo_min_pressure, mo_max_pressure, mo_pct_bad_pressure, mo_count_pressure, mo_avg_temperature,
     mo_std_temperature, mo_min_temperature, mo_max_temperature, mo_pct_bad_temperature,
     mo_count_temperature, mo_avg_vibration, mo_std_vibration, mo_min_vibration, mo_max_vibration,
     mo_pct_bad_vibration, mo_count_vibration, total_readings, total_bad, total_pct_bad, days_active],
    lambda x: CASE WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN replace(x::TEXT, 'inf', 'infinity')
                   ELSE regexp_replace(round(try_cast(x AS DECIMAL(38, 9)), 2)::TEXT, '\.00$|0$', '') END
    ) AS shown
FROM flat_features
