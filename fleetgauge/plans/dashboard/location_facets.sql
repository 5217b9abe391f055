-- uses: daily_wide
SELECT sensor_id, list_sort(list_distinct(list(location))) AS locations
FROM daily_wide
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
