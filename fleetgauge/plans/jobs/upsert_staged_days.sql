-- uses: daily_wide
WITH winners AS (
    SELECT *
    FROM staged_days
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_date ORDER BY delivered_at DESC, row_id DESC) = 1
)
SELECT sensor_id, ts_date, date_trunc('month', ts_date)::DATE AS ts_month,
       CASE WHEN s.row_id IS NULL THEN d.location ELSE s.location END AS location,
       d."current",
       CASE WHEN s.row_id IS NULL THEN d.humidity ELSE s.humidity END AS humidity,
       CASE WHEN s.row_id IS NULL THEN d.noise ELSE s.noise END AS noise,
       d."offset",
       CASE WHEN s.row_id IS NULL THEN d.pressure ELSE s.pressure END AS pressure,
       CASE WHEN s.row_id IS NULL THEN d.temperature ELSE s.temperature END AS temperature,
       CASE WHEN s.row_id IS NULL THEN d.vibration ELSE s.vibration END AS vibration,
       CASE WHEN s.row_id IS NULL THEN d.voltage ELSE s.voltage END AS voltage,
       CASE WHEN s.row_id IS NULL THEN d.any_bad ELSE s.any_bad END AS any_bad,
       s.row_id
FROM daily_wide d
FULL JOIN winners s USING (sensor_id, ts_date)
WHERE sensor_id IS NOT NULL AND ts_date IS NOT NULL
