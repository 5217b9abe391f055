-- The raw readings together with each message of the feed, once.
-- uses: messages
SELECT sensor_id, date, location, parameter, value, status FROM readings
UNION ALL
SELECT sensor_id, date, location, parameter, value, status FROM messages
