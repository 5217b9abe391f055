-- The runs of good days and of bad days of each named sensor.
-- uses: daily_wide
SELECT sensor_id, any_bad, min(ts_date) AS start_date, max(ts_date) AS end_date, count(*) AS days,
       first(location ORDER BY ts_date) AS location,
       lead(min(ts_date)) OVER (PARTITION BY sensor_id ORDER BY min(ts_date)) AS next_start
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date)
                - row_number() OVER (PARTITION BY sensor_id, any_bad ORDER BY ts_date) AS run
      FROM daily_wide
      WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id, any_bad, run
