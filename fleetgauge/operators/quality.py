"""Data quality checks for a daily table, evaluated together in a single pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from fleetgauge.functions.columns import all_of, any_of, named, quoted
from fleetgauge.functions.numbers import outside
from fleetgauge.schema import DAY_KEY, LIMITS, Limits
from fleetgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

FAILED_STATUSES = ("FAIL", "ERROR")
_REPORT_ROWS_TYPE = "array<struct<check_name: string, metric: string, metric_value: bigint, status: string>>"


class QualityError(RuntimeError):
    """Raised when a check fails or cannot run. `report` holds the results of all checks."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Check:
    """A quality check defined by named SQL count aggregates and a SQL condition that references them as `{name}`.

    The check passes only if the condition is true; null fails. A check without a condition has status INFO.
    """

    name: str
    counts: Mapping[str, str]
    passes_if: str | None = None
    status_column: str = "status"

    def status(self) -> Column:
        if self.passes_if is None:
            return lit("INFO").alias(self.status_column)
        return F.expr(
            f"IF({self.passes_if.format(**self.counts)}, 'PASS', 'FAIL')"
        ).alias(self.status_column)


def _count_where_expr(condition: str) -> str:
    """Build a conditional count that is null rather than 0 on empty input, so an empty table cannot pass."""
    return f"sum(IF({condition}, 1, 0))"


def build_value_range_check(limits: Mapping[str, Limits] = LIMITS) -> Check:
    """Build a check that counts out-of-range values among rows with a value for any parameter in `limits`."""
    bounds_by_column = {
        parameter.lower(): bounds for parameter, bounds in limits.items()
    }
    has_value = any_of(f"{quoted(name)} IS NOT NULL" for name in bounds_by_column)
    invalid_count_exprs = {
        f"invalid_{name}": f"{_count_where_expr(outside(quoted(name), bounds))} FILTER (WHERE {has_value})"
        for name, bounds in bounds_by_column.items()
    }
    return Check(
        "check_value_ranges",
        {"total_rows_with_values": f"count_if({has_value})", **invalid_count_exprs},
        all_of(f"{expr} = 0" for expr in invalid_count_exprs.values()),
        "range_validation_status",
    )


COMPLETENESS = Check(
    "check_completeness",
    {
        "total_rows": "count(*)",
        "unique_sensors": "count(DISTINCT sensor_id)",
        "unique_locations": "count(DISTINCT location)",
    },
    "count(sensor_id) > 0",
    "completeness_status",
)
CRITICAL_NULLS = Check(
    "check_critical_nulls",
    {
        "total_rows": "count(*)",
        "null_sensor_id": _count_where_expr("sensor_id IS NULL"),
        "null_date": _count_where_expr("ts_date IS NULL"),
        "null_location": _count_where_expr("location IS NULL"),
    },
    "{null_sensor_id} + {null_date} + {null_location} = 0",
    "integrity_status",
)
VALUE_RANGES = build_value_range_check()
UNIQUE_KEYS = Check(
    "check_unique_keys",
    {
        "total_rows": "count(*)",
        "unique_keys": "count(DISTINCT struct(sensor_id, ts_date))",
    },
    "{total_rows} = {unique_keys}",
    "key_status",
)
STANDARD_CHECKS = (COMPLETENESS, CRITICAL_NULLS, VALUE_RANGES)
STRICT_CHECKS = (*STANDARD_CHECKS, UNIQUE_KEYS)


def run_check(daily_df: DataFrame, check: Check) -> DataFrame:
    """Return a single row with the check's counts and status."""
    return daily_df.agg(*named(**check.counts), check.status())


def run_checks_by_group(
    daily_df: DataFrame, key_cols: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Evaluate the checks for each group, returning its row count and one status per check."""
    return daily_df.groupBy(*key_cols).agg(
        count("*").alias("total_rows"), *(check.status() for check in checks)
    )


def build_quality_report(
    daily_df: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Run the checks eagerly, returning one row per check and metric. A check that cannot run has status ERROR."""
    try:
        rows = [
            _build_report_row(c, name, F.expr(expr), c.status())
            for c in checks
            for name, expr in c.counts.items()
        ]
        return materialize(
            daily_df.agg(array(*rows).cast(_REPORT_ROWS_TYPE).alias("rows")).select(
                inline("rows")
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if len(checks) > 1:
            return reduce(
                DataFrame.unionByName,
                [build_quality_report(daily_df, [check]) for check in checks],
            )
        log.error("%s could not run: %s", checks[0].name, error)
        rows = [
            _build_report_row(checks[0], name, lit(None), lit("ERROR"))
            for name in checks[0].counts
        ]
        return daily_df.sparkSession.range(1).select(
            inline(array(*rows).cast(_REPORT_ROWS_TYPE))
        )


def require_passed(report_df: DataFrame, name_column: str = "check_name") -> None:
    """Raise a `QualityError` listing the report's checks with status FAIL or ERROR, if there are any."""
    failures = (
        report_df.filter(col("status").isin(*FAILED_STATUSES))
        .select(name_column, "status")
        .collect()
    )
    if failures:
        failure_summary = ", ".join(
            sorted({f"{name} ({status})" for name, status in failures})
        )
        raise QualityError(f"Checks did not pass: {failure_summary}", report_df)


def find_duplicate_keys(staged_df: DataFrame) -> DataFrame:
    """Return duplicate sensor-day keys in the staged data, with their row count, delivery count and row ID range."""
    agg_cols = named(
        row_count="count(*)",
        deliveries="count(DISTINCT delivery_id)",
        first_row_id="min(row_id)",
        last_row_id="max(row_id)",
    )
    return staged_df.groupBy(*DAY_KEY).agg(*agg_cols).filter("row_count > 1")


def _build_report_row(
    check: Check, metric: str, value: Column, status: Column
) -> Column:
    fields = {
        "check_name": lit(check.name),
        "metric": lit(metric),
        "value": value,
        "status": status,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))
