-- uses: daily_wide
SELECT row_number() OVER (ORDER BY lower(location) NULLS LAST, sensor_id NULLS LAST, ts_date) AS row_no,
       (row_no + 99) // 100 AS page_no, location, sensor_id, ts_date, any_bad
FROM daily_wide
