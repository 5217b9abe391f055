-- uses: shown_days
SELECT term, sensor_id, ts_date, location, any_bad
FROM (SELECT *, unnest(['ÉBREN', 'velmora w', '2024-02-2', '37.25', '%']) AS term FROM shown_days)
WHERE len(list_filter(shown, lambda field: contains(field, lower(term)))) > 0
