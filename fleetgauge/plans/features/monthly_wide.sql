-- uses: monthly_stats
SELECT sensor_id, ts_month,
       max(avg_value) FILTER (parameter = 'Current') AS mo_avg_current,
       max(std_value) FILTER (parameter = 'Current') AS mo_std_current,
       max(min_value) FILTER (parameter = 'Current') AS mo_min_current,
       max(max_value) FILTER (parameter = 'Current') AS mo_max_current,
       max(pct_bad) FILTER (parameter = 'Current') AS mo_pct_bad_current,
       max(readings_count) FILTER (parameter = 'Current') AS mo_count_current,
       max(avg_value) FILTER (parameter = 'Humidity') AS mo_avg_humidity,
       max(std_value) FILTER (parameter = 'Humidity') AS mo_std_humidity,
       max(min_value) FILTER (parameter = 'Humidity') AS mo_min_humidity,
       max(max_value) FILTER (parameter = 'Humidity') AS mo_max_humidity,
       max(pct_bad) FILTER (parameter = 'Humidity') AS mo_pct_bad_humidity,
       max(readings_count) FILTER (parameter = 'Humidity') AS mo_count_humidity,
       max(avg_value) FILTER (parameter = 'Noise') AS mo_avg_noise,
       max(std_value) FILTER (parameter = 'Noise') AS mo_std_noise,
       max(min_value) FILTER (parameter = 'Noise') AS mo_min_noise,
       max(max_value) FILTER (parameter = 'Noise') AS mo_max_noise,
       max(pct_bad) FILTER (parameter = 'Noise') AS mo_pct_bad_noise,
       max(readings_count) FILTER (parameter = 'Noise') AS mo_count_noise,
       max(avg_value) FILTER (parameter = 'Offset') AS mo_avg_offset,
       max(std_value) FILTER (parameter = 'Offset') AS mo_std_offset,
       max(min_value) FILTER (parameter = 'Offset') AS mo_min_offset,
       max(max_value) FILTER (parameter = 'Offset') AS mo_max_offset,
       max(pct_bad) FILTER (parameter = 'Offset') AS mo_pct_bad_offset,
       max(readings_count) FILTER (parameter = 'Offset') AS mo_count_offset,
       max(avg_value) FILTER (parameter = 'Pressure') AS mo_avg_pressure,
       max(std_value) FILTER (parameter = 'Pressure') AS mo_std_pressure,
       max(min_value) FILTER (parameter = 'Pressure') AS mo_min_pressure,
       max(max_value) FILTER (parameter = 'Pressure') AS mo_max_pressure,
       max(pct_bad) FILTER (parameter = 'Pressure') AS mo_pct_bad_pressure,
       max(readings_count) FILTER (parameter = 'Pressure') AS mo_count_pressure,
       max(avg_value) FILTER (parameter = 'Temperature') AS mo_avg_temperature,
       max(std_value) FILTER (parameter = 'Temperature') AS mo_std_temperature,
       max(min_value) FILTER (parameter = 'Temperature') AS mo_min_temperature,
       max(max_value) FILTER (parameter = 'Temperature') AS mo_max_temperature,
       max(pct_bad) FILTER (parameter = 'Temperature') AS mo_pct_bad_temperature,
       max(readings_count) FILTER (parameter = 'Temperature') AS mo_count_temperature,
       max(avg_value) FILTER (parameter = 'Vibration') AS mo_avg_vibration,
       max(std_value) FILTER (parameter = 'Vibration') AS mo_std_vibration,
       max(min_value) FILTER (parameter = 'Vibration') AS mo_min_vibration,
       max(max_value) FILTER (parameter = 'Vibration') AS mo_max_vibration,
       max(pct_bad) FILTER (parameter = 'Vibration') AS mo_pct_bad_vibration,
       max(readings_count) FILTER (parameter = 'Vibration') AS mo_count_vibration,
       max(avg_value) FILTER (parameter = 'Voltage') AS mo_avg_voltage,
       max(std_value) FILTER (parameter = 'Voltage') AS mo_std_voltage,
       max(min_value) FILTER (parameter = 'Voltage') AS mo_min_voltage,
       max(max_value) FILTER (parameter = 'Voltage') AS mo_max_voltage,
       max(pct_bad) FILTER (parameter = 'Voltage') AS mo_pct_bad_voltage,
       max(readings_count) FILTER (parameter = 'Voltage') AS mo_count_voltage
FROM monthly_stats
GROUP BY sensor_id, ts_month
