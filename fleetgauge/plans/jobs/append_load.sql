SELECT * FROM staged_days
