-- uses: flat_features
WITH usual AS (
    SELECT sensor_id, location
    FROM flat_features
    WHERE location IS NOT NULL
    GROUP BY sensor_id, location
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, location) = 1
), totals AS (
    SELECT sensor_id, count(*) AS days_of_data, min(ts_date) AS first_reading, max(ts_date) AS last_reading,
           max(total_readings) AS total_readings, max(total_bad) AS total_bad,
           round((max(total_pct_bad) * 100)::DECIMAL(38, 9), 2)::DOUBLE AS total_pct_bad,
           max(days_active) AS days_active, sum(any_bad)::BIGINT AS bad_days_count,
           round((avg(any_bad) * 100)::DECIMAL(38, 9), 2)::DOUBLE AS pct_bad_days,
           list_filter([{'name': 'Temperature', 'mean': avg(temperature)},
                        {'name': 'Humidity', 'mean': avg(humidity)},
                        {'name': 'Pressure', 'mean': avg(pressure)},
                        {'name': 'Vibration', 'mean': avg(vibration)},
                        {'name': 'Noise', 'mean': avg(noise)},
                        {'name': 'Current', 'mean': avg("current")},
                        {'name': 'Offset', 'mean': avg("offset")}], lambda p: p.mean IS NOT NULL) AS means
    FROM flat_features
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT sensor_id, location, totals.* EXCLUDE (sensor_id, means),
       list_transform(means, lambda p: p.name) AS parameters,
       map_from_entries(list_transform(means, lambda p:
           (lower(p.name), coalesce(round(try_cast(p.mean AS DECIMAL(38, 9)), 2)::DOUBLE, p.mean)))) AS avg_values
FROM totals
LEFT JOIN usual USING (sensor_id)
