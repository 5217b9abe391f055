-- uses: peaks
WITH latest AS (
    SELECT *
    FROM staged_days
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_date ORDER BY delivered_at DESC, row_id DESC) = 1
)
SELECT p.sensor_id, parameter, count(*) AS shared_days, median(logged - peak) AS median_difference,
       median(abs(logged - peak)) AS median_distance
FROM latest UNPIVOT (logged FOR measure IN (temperature, humidity, pressure, vibration, noise, voltage)) l
JOIN peaks p ON p.sensor_id = l.sensor_id AND p.ts_date = l.ts_date AND lower(parameter) = measure
WHERE isfinite(logged)
GROUP BY p.sensor_id, parameter
