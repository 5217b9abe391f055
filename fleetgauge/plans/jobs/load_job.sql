-- uses: check_completeness[staged_days=daily_wide] check_critical_nulls[staged_days=daily_wide]
-- uses: check_value_ranges[staged_days=daily_wide]
SELECT 'check_completeness' AS check_name, metric, metric_value, completeness_status AS status
FROM check_completeness
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (completeness_status))))
UNION ALL
SELECT 'check_critical_nulls' AS check_name, metric, metric_value, integrity_status AS status
FROM check_critical_nulls
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (integrity_status))))
UNION ALL
SELECT 'check_value_ranges' AS check_name, metric, metric_value, range_validation_status AS status
FROM check_value_ranges
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (range_validation_status))))
