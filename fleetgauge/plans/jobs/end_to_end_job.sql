-- uses: flat_features[readings=raw_csv_write] load_job[readings=raw_csv_write]
SELECT sensor_id, min(location) AS location, count(*) AS days_of_data, sum(any_bad)::BIGINT AS bad_days,
       max(total_readings) AS total_readings, (SELECT bool_and(status = 'PASS') FROM load_job) AS checks_passed
FROM flat_features
GROUP BY sensor_id
