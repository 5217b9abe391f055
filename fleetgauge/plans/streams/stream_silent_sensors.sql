SELECT sensor_id, received_at AS last_heard_at,
       lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS heard_again_at
FROM (SELECT DISTINCT trim(sensor_id, ' ') AS sensor_id, received_at FROM reading_feed)
WHERE sensor_id <> ''
QUALIFY coalesce(heard_again_at, (SELECT max(received_at) FROM reading_feed)) > received_at + INTERVAL 24 HOURS
