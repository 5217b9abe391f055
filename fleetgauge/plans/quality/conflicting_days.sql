-- uses: clean_readings
SELECT sensor_id, ts_date, count(*) AS readings_count,
       count(*) - count(DISTINCT (location, parameter, value, status)) AS repeated_readings,
       list_sort(list_distinct(list(location))) AS locations
FROM clean_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, ts_date
HAVING repeated_readings > 0 OR len(locations) > 1
