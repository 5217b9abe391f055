-- uses: flag_runs clean_readings
SELECT r.sensor_id, start_date, end_date, days AS bad_days, count(*) AS bad_readings,
       list_sort(list_distinct(list(parameter))) AS bad_parameters, next_start AS recovered_on
FROM flag_runs r
JOIN clean_readings c ON c.sensor_id = r.sensor_id AND ts_date BETWEEN start_date AND end_date
WHERE is_bad = 1
GROUP BY r.sensor_id, start_date, end_date, days, next_start
