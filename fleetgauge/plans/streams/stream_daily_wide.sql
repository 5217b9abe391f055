-- uses: daily_wide[readings=messages]
SELECT * FROM daily_wide
