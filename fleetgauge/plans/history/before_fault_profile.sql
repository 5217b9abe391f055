-- uses: peaks bad_episodes
SELECT e.sensor_id, start_date, parameter, count(*) AS days_before, avg(peak) AS mean_before,
       max(usual) AS usual_mean, avg(peak) - max(usual) AS excess
FROM bad_episodes e
JOIN (SELECT *, avg(peak) OVER (PARTITION BY sensor_id, parameter) AS usual FROM peaks) p
    ON p.sensor_id = e.sensor_id AND ts_date BETWEEN start_date - 7 AND start_date - 1
GROUP BY e.sensor_id, start_date, parameter
