-- uses: flag_runs
SELECT sensor_id, sum(days)::BIGINT AS days_of_data, sum(days * (1 - any_bad)) / sum(days) AS availability,
       count(*) FILTER (any_bad = 1) AS episodes,
       sum(days * (1 - any_bad)) / nullif(episodes, 0) AS good_days_per_episode,
       avg(next_start - start_date) FILTER (any_bad = 1) AS mean_days_to_recover,
       max(days * (1 - any_bad)) AS longest_good_run
FROM flag_runs
GROUP BY sensor_id
