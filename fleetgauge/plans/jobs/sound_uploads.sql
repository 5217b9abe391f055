-- uses: ingest_audit
SELECT * FROM reading_lines
WHERE file_name IN (SELECT file_name FROM ingest_audit WHERE 50 * malformed_lines <= total_lines)
