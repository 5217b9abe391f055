-- uses: stream_clean_feed
SELECT location, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS readings_count,
       sum(is_bad)::BIGINT AS bad_count, avg(is_bad) AS pct_bad
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, measured_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM stream_clean_feed
      WHERE measured_at IS NOT NULL)
GROUP BY location, window_start
