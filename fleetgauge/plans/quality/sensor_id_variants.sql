-- uses: clean_readings
SELECT sensor_id, first_value(sensor_id) OVER (PARTITION BY folded ORDER BY count(*) DESC, sensor_id) AS usual_id,
       count(*) AS readings_count
FROM (SELECT sensor_id, lower(regexp_replace(sensor_id, '[[:space:]]', '', 'g')) AS folded FROM clean_readings)
WHERE folded <> ''
GROUP BY sensor_id, folded
QUALIFY sensor_id <> usual_id
