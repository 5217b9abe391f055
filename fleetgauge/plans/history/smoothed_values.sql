-- uses: peaks
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, parameter ORDER BY ts_date) AS n FROM peaks
), walk AS (
    SELECT *, peak AS smoothed, NULL::DOUBLE AS surprise FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.*, 0.25 * p.peak + 0.75 * w.smoothed, p.peak - w.smoothed
    FROM walk w
    JOIN numbered p ON p.sensor_id = w.sensor_id AND p.parameter = w.parameter AND p.n = w.n + 1
)
SELECT * EXCLUDE (n) FROM walk
