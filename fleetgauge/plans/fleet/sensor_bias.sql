-- uses: site_peaks
WITH RECURSIVE polish AS (
    SELECT *, 0 AS sweep, 0::DOUBLE AS bias
    FROM site_peaks
    QUALIFY count(*) OVER (PARTITION BY parameter, location, ts_date) >= 2
    UNION ALL
    SELECT location, ts_date, parameter, sensor_id, peak, sweep + 1,
           median(peak - level) OVER (PARTITION BY sensor_id, parameter)
    FROM (SELECT *, median(peak - bias) OVER (PARTITION BY parameter, location, ts_date) AS level
          FROM polish
          WHERE sweep < 5)
)
SELECT sensor_id, parameter, count(*) AS observations, max(bias) AS bias
FROM polish
WHERE sweep = 5
GROUP BY sensor_id, parameter
