-- uses: clean_readings[readings=csv_ingest]
SELECT * FROM clean_readings
