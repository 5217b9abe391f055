SELECT * REPLACE (1 AS page_no) FROM view_requests
