-- uses: parsed_lines
SELECT sensor_id, date, location, parameter, value, status
FROM parsed_lines
WHERE well_formed
