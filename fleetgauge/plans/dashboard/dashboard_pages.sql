-- uses: shown_days request_outcomes
WITH kept AS (
    SELECT r.request_id, coalesce(r.page_no, 1) AS page_no, d.*,
           r.sort_direction IS NOT DISTINCT FROM 'desc' AS descending,
           CASE WHEN r.sort_column = 'location' THEN lower(d.location) END AS sort_text,
           round(CASE r.sort_column
               WHEN 'any_bad' THEN any_bad
               WHEN 'good_streak_days' THEN good_streak_days
               WHEN 'temperature' THEN temperature
               WHEN 'delta_temperature' THEN delta_temperature
               WHEN 'pressure' THEN pressure
               WHEN 'delta_pressure' THEN delta_pressure
               WHEN 'humidity' THEN humidity
               WHEN 'mean_7r_humidity' THEN mean_7r_humidity
               WHEN 'vibration' THEN vibration
               WHEN 'mean_7r_vibration' THEN mean_7r_vibration
               WHEN 'noise' THEN noise
               WHEN 'prev_noise' THEN prev_noise
               WHEN 'current' THEN "current"
               WHEN 'mean_7r_current' THEN mean_7r_current
               WHEN 'location' THEN NULL
               ELSE ts_date - DATE '1970-01-01' END, 9) AS sort_number
    FROM view_requests r
    JOIN request_outcomes o ON o.request_id = r.request_id AND o.outcome = 'OK'
    JOIN shown_days d ON d.sensor_id = r.sensor_id AND d.ts_date <= o.last_date
    WHERE (coalesce(r.location_filter, '') = '' OR d.location = r.location_filter)
      AND (coalesce(r.status_filter, '') = '' OR d.any_bad::TEXT = r.status_filter)
      AND (coalesce(r.search_term, '') = ''
           OR len(list_filter(d.shown, lambda field: contains(field, lower(r.search_term)))) > 0)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS matching_rows,
           row_number() OVER (PARTITION BY request_id ORDER BY
               CASE WHEN descending THEN sort_number END DESC NULLS LAST,
               CASE WHEN descending THEN sort_text END DESC NULLS LAST,
               sort_number NULLS LAST, sort_text NULLS LAST, ts_date) AS row_no
    FROM kept
)
SELECT request_id, row_no, matching_rows, (matching_rows + 99) // 100 AS total_pages,
       ts_date, location, any_bad, good_streak_days, temperature, delta_temperature, pressure,
       delta_pressure, humidity, mean_7r_humidity, vibration, mean_7r_vibration, noise, prev_noise,
       "current", mean_7r_current
FROM ranked
WHERE (row_no + 99) // 100 = page_no
