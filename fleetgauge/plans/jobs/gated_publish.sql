WITH verdicts AS (
    SELECT delivery_id, count(*) AS total_rows,
           count(sensor_id) > 0 AS complete,
           bool_and(sensor_id IS NOT NULL AND ts_date IS NOT NULL AND location IS NOT NULL) AS filled,
           count(coalesce(temperature, humidity, pressure, vibration)) > 0
               AND bool_or(temperature NOT BETWEEN -50 AND 150 OR humidity NOT BETWEEN 0 AND 100
                           OR pressure NOT BETWEEN 0 AND 2000 OR vibration < 0) IS NOT TRUE AS plausible,
           max(copies) = 1 AS keyed
    FROM (SELECT *, count(*) OVER (PARTITION BY delivery_id, sensor_id, ts_date) AS copies FROM staged_days)
    GROUP BY delivery_id
)
SELECT delivery_id, total_rows,
       if(complete, 'PASS', 'FAIL') AS completeness_status, if(filled, 'PASS', 'FAIL') AS integrity_status,
       if(plausible, 'PASS', 'FAIL') AS range_validation_status, if(keyed, 'PASS', 'FAIL') AS key_status,
       if(complete AND filled AND plausible AND keyed, total_rows, 0) AS published_rows
FROM verdicts
