-- uses: served_days
SELECT *
FROM served_days
WHERE location = 'Velmora Works' AND any_bad = 0
