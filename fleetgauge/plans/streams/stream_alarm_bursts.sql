-- uses: stream_clean_feed
WITH alarms AS (
    SELECT *, measured_at - INTERVAL 30 MINUTES
              > lag(measured_at) OVER (PARTITION BY location ORDER BY measured_at) AS opens
    FROM stream_clean_feed
    WHERE is_bad = 1 AND location IS NOT NULL AND measured_at IS NOT NULL
)
SELECT location, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS bad_count,
       count(DISTINCT sensor_id) AS sensors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY measured_at) AS burst FROM alarms)
GROUP BY location, burst
