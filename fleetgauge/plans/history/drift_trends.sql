-- uses: peaks
SELECT sensor_id, parameter, count(*) AS days_of_data, min(ts_date) AS first_date,
       regr_slope(peak, elapsed) AS slope_per_day, regr_intercept(peak, elapsed) AS start_level,
       CASE WHEN min(peak) < max(peak) THEN regr_r2(peak, elapsed) END AS r_squared
FROM (SELECT *, ts_date - min(ts_date) OVER (PARTITION BY sensor_id, parameter) AS elapsed FROM peaks)
GROUP BY sensor_id, parameter
HAVING count(*) >= 3
