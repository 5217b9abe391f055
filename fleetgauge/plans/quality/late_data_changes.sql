-- uses: daily_wide month_backfill
SELECT n.sensor_id, n.ts_date, CASE WHEN o.ts_date IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       list_filter([CASE WHEN n.any_bad IS DISTINCT FROM o.any_bad THEN 'any_bad' END,
                    CASE WHEN n."current" IS DISTINCT FROM o."current" THEN 'current' END,
                    CASE WHEN n.humidity IS DISTINCT FROM o.humidity THEN 'humidity' END,
                    CASE WHEN n.location IS DISTINCT FROM o.location THEN 'location' END,
                    CASE WHEN n.noise IS DISTINCT FROM o.noise THEN 'noise' END,
                    CASE WHEN n."offset" IS DISTINCT FROM o."offset" THEN 'offset' END,
                    CASE WHEN n.pressure IS DISTINCT FROM o.pressure THEN 'pressure' END,
                    CASE WHEN n.temperature IS DISTINCT FROM o.temperature THEN 'temperature' END,
                    CASE WHEN n.vibration IS DISTINCT FROM o.vibration THEN 'vibration' END,
                    CASE WHEN n.voltage IS DISTINCT FROM o.voltage THEN 'voltage' END],
                   lambda name: name IS NOT NULL AND o.ts_date IS NOT NULL) AS changed_columns
FROM month_backfill n
LEFT JOIN daily_wide o ON o.sensor_id IS NOT DISTINCT FROM n.sensor_id AND o.ts_date = n.ts_date
WHERE o.ts_date IS NULL OR len(changed_columns) > 0
