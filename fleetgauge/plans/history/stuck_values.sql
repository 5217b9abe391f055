-- uses: peaks
SELECT sensor_id, parameter, min(ts_date) AS start_date, max(ts_date) AS end_date,
       count(*) AS days_of_data, peak AS stuck_value
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, parameter ORDER BY ts_date)
                - row_number() OVER (PARTITION BY sensor_id, parameter, peak ORDER BY ts_date) AS run
      FROM peaks)
GROUP BY sensor_id, parameter, peak, run
HAVING count(*) >= 3
