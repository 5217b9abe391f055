-- uses: daily_wide
SELECT sensor_id, ts_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - ts_date - 1)::INT AS missing_days, next_date > today AS still_silent
FROM (SELECT sensor_id, ts_date, max(ts_date) OVER () AS today,
             coalesce(lead(ts_date) OVER (PARTITION BY sensor_id ORDER BY ts_date), today + 1) AS next_date
      FROM daily_wide
      WHERE sensor_id IS NOT NULL)
WHERE next_date > ts_date + 1
