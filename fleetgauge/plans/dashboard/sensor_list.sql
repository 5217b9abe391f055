-- uses: daily_wide
SELECT row_number() OVER (ORDER BY sensor_id NULLS LAST) AS list_no, sensor_id,
       min(location) AS location, count(*) AS total_readings
FROM daily_wide
GROUP BY sensor_id
