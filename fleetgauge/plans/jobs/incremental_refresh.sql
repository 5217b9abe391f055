-- uses: feature_table[readings=readings_and_messages]
SELECT * FROM feature_table
