SELECT received_at::DATE AS received_date, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (ts_date IS NULL) AS undated, count(*) FILTER (ts_date < received_at::DATE) AS late,
       greatest(max(received_at::DATE - ts_date), 0)::INT AS max_days_late,
       count(*) FILTER (measured_at IS NULL) AS no_clock,
       count(*) FILTER (measured_at > received_at) AS clock_ahead
FROM (SELECT message_id, received_at, measured_at, count(*) AS copies,
             CASE WHEN regexp_full_match(date, '\d{4}(-\d\d-|\.\d\d\.|/\d\d/)\d\d') AND date NOT LIKE '0000%'
                  THEN try_cast(translate(date, './', '--') AS DATE) END AS ts_date
      FROM reading_feed
      GROUP BY ALL)
GROUP BY received_date
