"""User-defined data quality checks, configured in a rules table."""

from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StructType

from fleetgauge.functions.columns import quoted
from fleetgauge.functions.numbers import outside
from fleetgauge.operators.quality import FAILED_STATUSES
from fleetgauge.schema import Limits

_RESULT_SCHEMA = pa.schema(
    {
        "rule_id": pa.int64(),
        "rule_name": pa.string(),
        "violations": pa.int64(),
        "status": pa.string(),
    }
)


def check_rules(
    df: DataFrame, rules_df: DataFrame, batch_size: int = 1000
) -> DataFrame:
    """Count violations for each rule in batches of `batch_size` rules, reading only the referenced columns.

    An invalid rule has status ERROR and does not block the others. A rule that is not asserted has status INFO.
    `gate_passed` is true if no rule has status FAIL or ERROR. Runs a Spark job for each batch.
    """
    spark = df.sparkSession
    batch_reports = []
    gate_passed = True
    for rule_batch in batched(rules_df.toLocalIterator(), batch_size):
        conditions = [
            _build_violation_condition(rule, df.schema) for rule in rule_batch
        ]
        distinct_conditions = list(set(conditions) - {None})
        counts = (
            df.selectExpr(
                *(f"count_if({condition})" for condition in distinct_conditions)
            ).first()
            if distinct_conditions
            else ()
        )
        violations = dict(zip(distinct_conditions, counts, strict=True))
        results = [
            _build_result_row(rule, violations.get(condition))
            for rule, condition in zip(rule_batch, conditions)
        ]
        gate_passed &= not any(status in FAILED_STATUSES for *_, status in results)
        batch_reports.append(
            spark.createDataFrame(pa.table(list(zip(*results)), schema=_RESULT_SCHEMA))
        )
    report_df = reduce(
        DataFrame.union,
        batch_reports or [spark.createDataFrame(_RESULT_SCHEMA.empty_table())],
    )
    return report_df.withColumn("gate_passed", lit(gate_passed))


def _build_result_row(rule: Row, violation_count: int | None) -> tuple:
    if violation_count is None:
        status = "ERROR"
    else:
        status = "INFO" if not rule.asserted else "FAIL" if violation_count else "PASS"
    return rule.rule_id, rule.rule_name, violation_count, status


def _build_violation_condition(rule: Row, schema: StructType) -> str | None:
    """Return a SQL predicate matching rows that violate the rule, or None if the rule is invalid for the schema."""
    if rule.column_name not in schema.names:
        return None
    if rule.rule_kind == "filled":
        return f"{quoted(rule.column_name)} IS NULL"
    if rule.rule_kind == "range" and isinstance(
        schema[rule.column_name].dataType, NumericType
    ):
        return outside(
            quoted(rule.column_name), Limits(rule.low_bound, rule.high_bound)
        )
    return None
