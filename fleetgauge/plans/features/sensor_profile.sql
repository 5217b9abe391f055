-- uses: clean_readings
SELECT sensor_id, count(*) AS total_readings, sum(is_bad)::BIGINT AS total_bad, avg(is_bad) AS total_pct_bad,
       min(ts_date) AS first_seen_date, max(ts_date) AS last_seen_date,
       count(DISTINCT location) AS distinct_locations, count(DISTINCT parameter) AS distinct_parameters,
       (max(ts_date) - min(ts_date) + 1)::INT AS days_active
FROM clean_readings
GROUP BY sensor_id
