-- uses: valid_readings
SELECT DISTINCT ON (sensor_id, parameter, ts_date) sensor_id, parameter, ts_date,
       count(*) OVER mtd AS mtd_count, avg(value) OVER mtd AS mtd_avg, stddev_samp(value) OVER mtd AS mtd_std,
       min(value) OVER mtd AS mtd_min, max(value) OVER mtd AS mtd_max, avg(is_bad) OVER mtd AS mtd_pct_bad,
       count(*) OVER life AS readings_to_date, (sum(is_bad) OVER life)::BIGINT AS bad_to_date
FROM valid_readings
WINDOW mtd AS (PARTITION BY sensor_id, parameter, ts_month ORDER BY ts_date),
       life AS (PARTITION BY sensor_id ORDER BY ts_date)
