-- uses: stream_clean_feed valid_readings
WITH baselines AS (
    SELECT sensor_id, parameter, avg(value) AS mean, stddev_samp(value) AS std
    FROM valid_readings
    WHERE status = 'GOOD'
    GROUP BY sensor_id, parameter
    HAVING count(*) >= 30 AND count(DISTINCT value) > 1
), scored AS (
    SELECT *, CASE WHEN isfinite(value) THEN (value - mean) / std END AS z_score,
           CASE parameter WHEN 'Temperature' THEN value BETWEEN -50 AND 150
                          WHEN 'Humidity' THEN value BETWEEN 0 AND 100
                          WHEN 'Pressure' THEN value BETWEEN 0 AND 2000
                          WHEN 'Vibration' THEN value >= 0 END AS plausible
    FROM stream_clean_feed
    LEFT JOIN baselines USING (sensor_id, parameter)
)
SELECT message_id, sensor_id, parameter, ts_date, value,
       CASE WHEN NOT plausible THEN 'out_of_range' WHEN status = 'BAD' THEN 'bad_status'
            WHEN abs(z_score) > 3 THEN 'deviation' END AS reason,
       z_score
FROM scored
WHERE reason IS NOT NULL
