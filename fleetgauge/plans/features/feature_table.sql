-- uses: flat_features
SELECT sensor_id, ts_date, ts_month, location, noise, vibration, humidity, pressure, "current", temperature,
       "offset", any_bad, good_streak_days, prev_noise, delta_noise, mean_7r_noise, prev_vibration,
       delta_vibration, mean_7r_vibration, prev_humidity, delta_humidity, mean_7r_humidity, prev_pressure,
       delta_pressure, mean_7r_pressure, prev_current, delta_current, mean_7r_current, prev_temperature,
       delta_temperature, mean_7r_temperature, prev_offset, delta_offset, mean_7r_offset,
       [mo_avg_current, mo_avg_humidity, mo_avg_noise, mo_avg_offset, mo_avg_pressure, mo_avg_temperature,
        mo_avg_vibration, mo_avg_voltage] AS mo_avg,
       [mo_std_current, mo_std_humidity, mo_std_noise, mo_std_offset, mo_std_pressure, mo_std_temperature,
        mo_std_vibration, mo_std_voltage] AS mo_std,
       [mo_min_current, mo_min_humidity, mo_min_noise, mo_min_offset, mo_min_pressure, mo_min_temperature,
        mo_min_vibration, mo_min_voltage] AS mo_min,
       [mo_max_current, mo_max_humidity, mo_max_noise, mo_max_offset, mo_max_pressure, mo_max_temperature,
        mo_max_vibration, mo_max_voltage] AS mo_max,
       [mo_pct_bad_current, mo_pct_bad_humidity, mo_pct_bad_noise, mo_pct_bad_offset, mo_pct_bad_pressure,
        mo_pct_bad_temperature, mo_pct_bad_vibration, mo_pct_bad_voltage] AS mo_pct_bad,
       [mo_count_current, mo_count_humidity, mo_count_noise, mo_count_offset, mo_count_pressure,
        mo_count_temperature, mo_count_vibration, mo_count_voltage] AS mo_count,
       total_readings, total_bad, total_pct_bad, first_seen_date, last_seen_date, distinct_locations,
       distinct_parameters, days_active, voltage, bad_cum
FROM flat_features
