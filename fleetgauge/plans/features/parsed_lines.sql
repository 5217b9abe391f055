-- Every uploaded line with its fields.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS written
    FROM reading_lines
), unquoted AS (
    SELECT *, list_transform(written, lambda field:
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
    FROM split
)
SELECT file_name, line_no, line_text,
       fields[1] AS sensor_id, fields[2] AS date, fields[3] AS location, fields[4] AS parameter,
       try_cast(trim(fields[5], ' ') AS DOUBLE) AS value, fields[6] AS status,
       coalesce(len(written) = 6 AND array_to_string(written, ',') = line_text
                AND (fields[5] IS NULL OR regexp_full_match(fields[5],
                    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf|-?Infinity')), false) AS well_formed
FROM unquoted
