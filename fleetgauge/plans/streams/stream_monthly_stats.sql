-- uses: monthly_stats[readings=messages]
SELECT * FROM monthly_stats
