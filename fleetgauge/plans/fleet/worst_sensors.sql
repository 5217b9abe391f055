-- uses: daily_wide
SELECT location, ts_month,
       (row_number() OVER (PARTITION BY location, ts_month ORDER BY sum(any_bad) DESC, count(*), sensor_id))::INT
           AS rank_no,
       sensor_id, sum(any_bad)::BIGINT AS bad_days, count(*) AS days_of_data
FROM daily_wide
WHERE sensor_id IS NOT NULL AND location IS NOT NULL
GROUP BY location, ts_month, sensor_id
HAVING sum(any_bad) > 0
QUALIFY rank_no <= 5
