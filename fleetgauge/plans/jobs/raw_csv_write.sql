SELECT nullif(sensor_id, '') AS sensor_id, nullif(date, '') AS date, nullif(location, '') AS location,
       nullif(parameter, '') AS parameter, value, nullif(status, '') AS status
FROM readings
