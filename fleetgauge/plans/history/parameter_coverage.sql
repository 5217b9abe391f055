-- uses: peaks daily_wide
SELECT sensor_id, parameter, ts_month, count(*) AS reporting_days, count(peak) AS covered_days,
       count(peak) / count(*) AS coverage
FROM daily_wide
JOIN (SELECT DISTINCT sensor_id, parameter FROM peaks) USING (sensor_id)
LEFT JOIN peaks USING (sensor_id, parameter, ts_date)
GROUP BY sensor_id, parameter, ts_month
