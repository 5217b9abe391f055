-- uses: parsed_lines
WITH judged AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(date, '\d{4}(-\d\d-|\.\d\d\.|/\d\d/)\d\d') AND date NOT LIKE '0000%'
                THEN try_cast(translate(date, './', '--') AS DATE) END AS ts_date,
           CASE WHEN line_text = 'Sensor_ID,Date,Location,Parameter,Value,Status' THEN 'header'
                WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
                WHEN NOT well_formed THEN 'malformed'
                WHEN ts_date IS NULL THEN 'undated'
                ELSE 'clean' END AS outcome
    FROM parsed_lines
)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (outcome = 'header') AS header_lines,
       count(*) FILTER (outcome = 'blank') AS blank_lines,
       count(*) FILTER (outcome = 'malformed') AS malformed_lines,
       count(*) FILTER (outcome = 'undated') AS undated_lines,
       count(*) FILTER (outcome = 'clean') AS clean_lines,
       min(line_no) FILTER (outcome = 'malformed') AS first_malformed_line
FROM judged
GROUP BY file_name
