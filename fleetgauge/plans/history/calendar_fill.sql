-- uses: peaks
WITH calendar AS (
    SELECT sensor_id, parameter, unnest(generate_series(min(ts_date), max(ts_date), INTERVAL 1 DAY))::DATE AS day
    FROM peaks
    GROUP BY sensor_id, parameter
)
SELECT c.sensor_id, c.parameter, day AS ts_date, CASE WHEN b.ts_date = day THEN b.peak END AS peak,
       b.peak AS carried, (day - b.ts_date)::INT AS days_since,
       b.peak + (a.peak - b.peak) * days_since / greatest(a.ts_date - b.ts_date, 1) AS interpolated
FROM calendar c
ASOF JOIN peaks b ON b.sensor_id = c.sensor_id AND b.parameter = c.parameter AND day >= b.ts_date
ASOF JOIN peaks a ON a.sensor_id = c.sensor_id AND a.parameter = c.parameter AND day <= a.ts_date
