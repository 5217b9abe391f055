-- uses: clean_readings
SELECT sensor_id, parameter, ts_month, count(*) AS readings_count, avg(value) AS avg_value,
       CASE WHEN count(value) > 1 AND NOT bool_and(isfinite(value)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(value) FILTER (isfinite(value)) END AS std_value,
       min(value) AS min_value, max(value) AS max_value, sum(is_bad) / count(*) AS pct_bad
FROM clean_readings
GROUP BY sensor_id, parameter, ts_month
