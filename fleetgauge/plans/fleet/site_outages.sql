-- uses: daily_wide
WITH placed AS (
    SELECT ts_date, lead(ts_date) OVER by_day AS next_date,
        last_value(if(regexp_matches(location, '\S'), location, NULL) IGNORE NULLS) OVER by_day AS site
    FROM daily_wide
    WHERE sensor_id IS NOT NULL
    WINDOW by_day AS (PARTITION BY sensor_id ORDER BY ts_date)
), expected AS (
    SELECT *, coalesce(next_date - 1, least(ts_date + 30, (SELECT max(ts_date) FROM daily_wide))) AS until FROM placed
)
SELECT site AS location, day AS ts_date, count(*) AS sensors, count(*) FILTER (day > heard) AS silent
FROM (SELECT site, ts_date AS heard, unnest(generate_series(ts_date, until, INTERVAL 1 DAY))::DATE AS day FROM expected)
WHERE site IS NOT NULL
GROUP BY site, day
HAVING sensors >= 3 AND 2 * silent >= sensors
