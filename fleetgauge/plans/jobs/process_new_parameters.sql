-- uses: flat_features[readings=csv_ingest] monthly_stats[readings=csv_ingest]
-- uses: daily_wide_discovered[readings=csv_ingest]
WITH cells AS (
    SELECT f.sensor_id, f.ts_date, f.ts_month, p.parameter, d.max_value, location, any_bad, good_streak_days,
        total_readings,
        if(p.parameter IN ('Current', 'Humidity', 'Noise', 'Offset', 'Pressure', 'Temperature', 'Vibration'),
           d.max_value, NULL) AS trended
    FROM flat_features f
    CROSS JOIN (SELECT DISTINCT parameter FROM monthly_stats WHERE parameter <> '') p
    LEFT JOIN daily_wide_discovered d
        ON d.sensor_id IS NOT DISTINCT FROM f.sensor_id AND d.ts_date = f.ts_date AND d.parameter = p.parameter
)
SELECT sensor_id, ts_date, parameter, cells.max_value, lag(trended) OVER by_day AS prev_value,
    trended - prev_value AS delta_value, avg(trended) OVER (by_day ROWS 6 PRECEDING) AS mean_7r_value,
    avg_value AS mo_avg, std_value AS mo_std, min_value AS mo_min, monthly_stats.max_value AS mo_max,
    pct_bad AS mo_pct_bad, readings_count AS mo_count, location, any_bad, good_streak_days, total_readings
FROM cells LEFT JOIN monthly_stats USING (sensor_id, parameter, ts_month)
WINDOW by_day AS (PARTITION BY sensor_id, parameter ORDER BY ts_date)
QUALIFY cells.max_value IS NOT NULL OR mo_count IS NOT NULL
