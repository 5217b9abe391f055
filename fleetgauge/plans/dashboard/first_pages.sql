-- uses: dashboard_pages[view_requests=first_page_requests]
SELECT request_id, matching_rows, total_pages FROM dashboard_pages WHERE row_no = 1
