-- uses: daily_wide[readings=readings_and_messages]
SELECT * FROM daily_wide
