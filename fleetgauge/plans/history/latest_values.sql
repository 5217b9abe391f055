-- uses: valid_readings
SELECT sensor_id, parameter, max(ts_date) AS last_date,
       first(value ORDER BY ts_date DESC, value DESC) AS last_peak,
       first(is_bad ORDER BY ts_date DESC, is_bad DESC) AS last_is_bad,
       (max(max(ts_date)) OVER () - max(ts_date))::INT AS age_days,
       max(ts_date) FILTER (status = 'GOOD') AS last_good_date,
       first(value ORDER BY ts_date DESC, value DESC) FILTER (status = 'GOOD') AS last_good_peak
FROM valid_readings
GROUP BY sensor_id, parameter
