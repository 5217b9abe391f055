-- uses: peaks
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER baseline AS n, avg(peak) OVER baseline AS m, stddev_samp(peak) OVER baseline AS s,
           min(peak) OVER baseline = max(peak) OVER baseline AS flat
    FROM peaks
    WINDOW baseline AS (PARTITION BY sensor_id, parameter ORDER BY ts_date ROWS 19 PRECEDING)
), walk AS (
    SELECT sensor_id, parameter, ts_date, n, m, s, flat, 0::DOUBLE AS up, 0::DOUBLE AS down
    FROM numbered
    WHERE n = 20
    UNION ALL
    SELECT p.sensor_id, p.parameter, p.ts_date, p.n, if(afresh, p.m, w.m), if(afresh, p.s, w.s), afresh AND p.flat,
           if(afresh, 0, greatest(up + (p.peak - w.m) / w.s - 0.5, 0)),
           if(afresh, 0, greatest(down - (p.peak - w.m) / w.s - 0.5, 0))
    FROM (SELECT *, flat OR up > 5 OR down > 5 AS afresh FROM walk) w
    JOIN numbered p ON p.sensor_id = w.sensor_id AND p.parameter = w.parameter AND p.n = w.n + if(afresh, 20, 1)
)
SELECT sensor_id, parameter, ts_date, if(up > 5, 'up', 'down') AS direction, greatest(up, down) AS score,
       m AS baseline_mean, s AS baseline_std
FROM walk
WHERE up > 5 OR down > 5
