-- uses: daily_wide
SELECT sensor_id, (row_number() OVER stays)::INT AS stay_no, location, min(ts_date) AS valid_from,
       max(ts_date) AS last_seen, lead(min(ts_date)) OVER stays AS valid_to, count(*) AS days_of_data
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date)
                - row_number() OVER (PARTITION BY sensor_id, location ORDER BY ts_date) AS run
      FROM daily_wide
      WHERE sensor_id IS NOT NULL AND location IS NOT NULL)
GROUP BY sensor_id, location, run
WINDOW stays AS (PARTITION BY sensor_id ORDER BY min(ts_date))
