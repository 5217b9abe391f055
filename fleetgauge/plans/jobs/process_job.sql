-- uses: feature_table[readings=csv_ingest]
SELECT * FROM feature_table
