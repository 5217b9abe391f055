-- uses: valid_readings
SELECT sensor_id, parameter, ts_date, value, status, avg(value) OVER same AS month_avg,
       stddev_samp(value) OVER same AS month_std, (value - month_avg) / month_std AS z_score
FROM valid_readings
WINDOW same AS (PARTITION BY sensor_id, parameter, ts_month)
QUALIFY min(value) OVER same < max(value) OVER same AND abs(z_score) > 3
