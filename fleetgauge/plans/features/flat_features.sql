-- The 92 flat columns of the feature table, in no particular order.
-- uses: daily_wide daily_trends good_streaks monthly_wide sensor_profile
SELECT t.*, d.ts_month, d.location, d.voltage, d.any_bad, s.good_streak_days, s.bad_cum,
       m.* EXCLUDE (sensor_id, ts_month), p.* EXCLUDE (sensor_id)
FROM daily_wide d
JOIN daily_trends t ON t.sensor_id IS NOT DISTINCT FROM d.sensor_id AND t.ts_date = d.ts_date
JOIN good_streaks s ON s.sensor_id IS NOT DISTINCT FROM d.sensor_id AND s.ts_date = d.ts_date
LEFT JOIN monthly_wide m ON m.sensor_id = d.sensor_id AND m.ts_month = d.ts_month
LEFT JOIN sensor_profile p ON p.sensor_id = d.sensor_id
