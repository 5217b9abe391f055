"""Load job: publish Parquet data to a target table with data quality checks."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.operators.deliveries import conform, with_constraint_violation_reason
from fleetgauge.operators.quality import (
    STANDARD_CHECKS,
    STRICT_CHECKS,
    Check,
    build_quality_report,
    require_passed,
)
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.tables import read_parquet
from fleetgauge.sources.targets import CatalogTable, JdbcTable, Target

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def load_parquet(
    spark: SparkSession, input_path: str, target: Target, mode: str = "overwrite"
) -> int:
    """Load Parquet files unchanged, in `overwrite` or `append` mode. Logs a preview; returns the row count."""
    df = read_parquet(spark, input_path)
    for row in df.take(PREVIEW_ROWS):
        log.info("Preview: %s", row.asDict())
    row_count = df.count()
    target.write(df, mode)
    log.info("Loaded %d rows into %s (%s)", row_count, target.name, mode)
    return row_count


def load_and_check(
    spark: SparkSession,
    input_path: str,
    target: Target,
    mode: str = "overwrite",
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Overwrite or append to the target table, validate the loaded table and return the quality report.

    If a check fails or cannot run, raises `QualityError` with the report. The load is not rolled back.
    """
    load_parquet(spark, input_path, target, mode)
    report = build_quality_report(target.read(spark), checks)
    require_passed(report)
    return report


def check_and_load(
    spark: SparkSession,
    input_path: str,
    target: Target,
    mode: str = "overwrite",
    checks: Sequence[Check] = STRICT_CHECKS,
) -> DataFrame:
    """Like `load_and_check`, but validate the input first, including its key. Nothing is published on failure."""
    report = build_quality_report(read_parquet(spark, input_path), checks)
    require_passed(report)
    load_parquet(spark, input_path, target, mode)
    return report


def publish_with_constraints(
    features: DataFrame,
    target: Target,
    rejects_path: str,
    num_partitions: int | None = None,
) -> dict[str, int]:
    """Overwrite the target table with the feature rows that satisfy the non-null key and string length constraints.

    Rejected rows are written to `rejects_path` with their `reason`. Returns the rejected row count per reason.
    If `num_partitions` matches the `tasks` passed to `feature_table`, a catalog table is written without a shuffle.
    """
    return publish_valid_rows(
        with_constraint_violation_reason(features),
        features.schema,
        target,
        rejects_path,
        num_partitions,
    )


def publish_valid_rows(
    judged: DataFrame,
    schema: StructType,
    target: Target,
    rejects_path: str,
    num_partitions: int | None = None,
) -> dict[str, int]:
    """Publish rows with a null `reason`, conformed to `schema`, and write the rest to `rejects_path`.

    JDBC targets are written as keyed tables.
    """
    can_skip_rewrite = (
        isinstance(target, CatalogTable) and judged.drop("reason").schema == schema
    )
    with (
        target.replacing(judged, num_partitions)
        if can_skip_rewrite
        else _replacing_with_rewrite(judged, schema, target)
    ) as rejected:
        rejected.write.parquet(rejects_path, mode="overwrite")
        counts_by_reason = dict(rejected.groupBy("reason").count().collect())
    log.info("Rejected rows: %s", counts_by_reason or "none")
    return counts_by_reason


@contextmanager
def _replacing_with_rewrite(
    judged: DataFrame, schema: StructType, target: Target
) -> Iterator[DataFrame]:
    """Like `CatalogTable.replacing`, for rows that must be rewritten with a different schema or to a database."""
    materialized = materialize(judged)
    yield materialized.filter("reason IS NOT NULL")
    keyed_target = (
        replace(target, keyed=True) if isinstance(target, JdbcTable) else target
    )
    keyed_target.write(conform(materialized.filter("reason IS NULL"), schema))
    release(materialized)
