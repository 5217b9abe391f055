-- uses: stream_clean_feed
SELECT b.message_id, b.sensor_id, b.parameter, b.measured_at,
       g.message_id AS recovery_id, g.measured_at AS recovered_at
FROM stream_clean_feed b
LEFT JOIN (SELECT * FROM stream_clean_feed WHERE status = 'GOOD') g
    ON g.sensor_id = b.sensor_id AND g.parameter = b.parameter
    AND g.measured_at > b.measured_at AND g.measured_at <= b.measured_at + INTERVAL 24 HOURS
WHERE b.status = 'BAD' AND b.sensor_id IS NOT NULL AND b.parameter IS NOT NULL AND b.measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.message_id ORDER BY g.measured_at, g.message_id) = 1
