SELECT count(*) AS total_rows_with_values,
       sum((temperature NOT BETWEEN -50 AND 150 IS TRUE)::INT)::BIGINT AS invalid_temperature,
       sum((humidity NOT BETWEEN 0 AND 100 IS TRUE)::INT)::BIGINT AS invalid_humidity,
       sum((pressure NOT BETWEEN 0 AND 2000 IS TRUE)::INT)::BIGINT AS invalid_pressure,
       sum((vibration < 0 IS TRUE)::INT)::BIGINT AS invalid_vibration,
       CASE greatest(invalid_temperature, invalid_humidity, invalid_pressure, invalid_vibration)
           WHEN 0 THEN 'PASS' ELSE 'FAIL' END AS range_validation_status
FROM staged_days
WHERE coalesce(temperature, humidity, pressure, vibration) IS NOT NULL
