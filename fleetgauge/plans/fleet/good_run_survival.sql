-- uses: flag_runs
WITH durations AS (
    SELECT location, (coalesce(next_start, end_date) - start_date)::INT AS duration_days,
           count(*) AS runs, count(next_start) AS failures
    FROM flag_runs
    WHERE any_bad = 0
    GROUP BY ALL
), risks AS (
    SELECT location, duration_days,
           (sum(runs) OVER (PARTITION BY location ORDER BY duration_days DESC))::BIGINT AS at_risk, failures
    FROM durations
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY location ORDER BY duration_days) AS survival
FROM risks
WHERE failures > 0
