-- uses: request_outcomes report_view dashboard_pages first_pages
WITH fetched AS (
    SELECT request_id, sensor_id, count(*) AS fetched_rows, list_sort(list_distinct(list(location))) AS location_choices
    FROM view_requests JOIN request_outcomes USING (request_id) JOIN report_view USING (sensor_id)
    WHERE outcome = 'OK' AND ts_date <= last_date
    GROUP BY ALL
)
SELECT request_id, row_no, fetched_rows, location_choices, coalesce(first_pages.matching_rows, 0) AS matching_rows,
    coalesce(first_pages.total_pages, 0) AS total_pages, shown.* EXCLUDE (sensor_id)
FROM fetched
LEFT JOIN first_pages USING (request_id)
LEFT JOIN dashboard_pages USING (request_id)
LEFT JOIN report_view shown ON shown.sensor_id = fetched.sensor_id AND shown.ts_date = dashboard_pages.ts_date
