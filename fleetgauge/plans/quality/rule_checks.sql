-- uses: flat_features
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (sensor_id, location, ts_date, ts_month, first_seen_date, last_seen_date))::DOUBLE
    FROM flat_features
), others AS (
    SELECT length(COLUMNS('^(sensor_id|location|ts_date|ts_month|.*_seen_date)$')::TEXT)::DOUBLE
    FROM flat_features
), cells AS (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT * FROM others UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), kinds AS (
    SELECT name, unnest(['filled', 'range']) AS kind
    FROM (SELECT count(COLUMNS(*)) FROM numbers) UNPIVOT (cells FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT name, 'filled' FROM (SELECT count(COLUMNS(*)) FROM others) UNPIVOT (cells FOR name IN (COLUMNS(*)))
), broken AS (
    SELECT rule_id, count(*) AS cells
    FROM check_rules
    JOIN cells ON name = column_name
    WHERE CASE rule_kind WHEN 'filled' THEN cell IS NULL ELSE cell < low_bound OR cell > high_bound END
    GROUP BY rule_id
), results AS (
    SELECT rule_id, rule_name, CASE WHEN kind IS NOT NULL THEN coalesce(broken.cells, 0) END AS violations,
           CASE WHEN kind IS NULL THEN 'ERROR' WHEN asserted IS NOT TRUE THEN 'INFO'
                WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM check_rules
    LEFT JOIN kinds ON name = column_name AND kind = rule_kind
    LEFT JOIN broken USING (rule_id)
)
SELECT *, bool_and(status IN ('PASS', 'INFO')) OVER () AS gate_passed
FROM results
