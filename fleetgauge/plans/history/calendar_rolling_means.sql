-- uses: peaks
SELECT *, count(*) OVER short AS days_7, avg(peak) OVER short AS mean_7,
       count(*) OVER long AS days_30, avg(peak) OVER long AS mean_30, max(peak) OVER long AS max_30
FROM peaks
WINDOW short AS (PARTITION BY sensor_id, parameter ORDER BY ts_date RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY sensor_id, parameter ORDER BY ts_date RANGE INTERVAL 29 DAYS PRECEDING)
