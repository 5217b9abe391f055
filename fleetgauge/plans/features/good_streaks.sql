-- uses: daily_wide
SELECT *, (row_number() OVER (PARTITION BY sensor_id, bad_cum ORDER BY ts_date) - 1)::INT AS good_streak_days
FROM (SELECT sensor_id, ts_date, any_bad,
             (sum(any_bad) OVER (PARTITION BY sensor_id ORDER BY ts_date))::BIGINT AS bad_cum
      FROM daily_wide)
