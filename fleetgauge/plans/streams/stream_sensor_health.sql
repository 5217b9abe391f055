-- uses: sensor_profile[readings=messages] good_streaks[readings=messages]
SELECT p.*, any_bad, bad_cum, good_streak_days
FROM sensor_profile p
JOIN good_streaks s ON s.sensor_id = p.sensor_id AND s.ts_date = p.last_seen_date
