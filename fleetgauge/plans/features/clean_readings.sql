SELECT trim(sensor_id, ' ') AS sensor_id,
       array_to_string(list_transform(string_split(lower(trim(location, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ') AS location,
       array_to_string(list_transform(string_split(lower(trim(parameter, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ') AS parameter,
       value,
       CASE upper(trim(status, ' ')) WHEN 'GOOD' THEN 'GOOD' WHEN 'BAD' THEN 'BAD' ELSE 'UNKNOWN' END AS status,
       ts_date, year(ts_date)::INT AS year, month(ts_date)::INT AS month, day(ts_date)::INT AS day,
       date_trunc('month', ts_date)::DATE AS ts_month,
       CASE upper(trim(status, ' ')) WHEN 'BAD' THEN 1 ELSE 0 END AS is_bad
FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}(-\d\d-|\.\d\d\.|/\d\d/)\d\d') AND date NOT LIKE '0000%'
                     THEN try_cast(translate(date, './', '--') AS DATE) END AS ts_date
      FROM readings)
WHERE ts_date IS NOT NULL
