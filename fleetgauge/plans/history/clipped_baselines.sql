-- uses: valid_readings
WITH RECURSIVE passes AS (
    SELECT sensor_id, parameter, count(*) AS readings_count, 0 AS rounds, list(value) AS kept
    FROM valid_readings
    GROUP BY sensor_id, parameter
    UNION ALL
    SELECT sensor_id, parameter, readings_count, rounds + 1,
           list_filter(kept, lambda value: abs(value - mean) <= 3 * std) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
    WHERE rounds < 10 AND list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT sensor_id, parameter, readings_count, len(kept) AS kept_count, rounds, list_avg(kept) AS baseline_mean,
       list_stddev_samp(kept) AS baseline_std, list_min(kept) AS kept_min, list_max(kept) AS kept_max
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id, parameter)
