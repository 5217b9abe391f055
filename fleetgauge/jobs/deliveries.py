"""Ingest daily rows from data loggers by upsert, per-delivery quality checks or schema enforcement."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetgauge.functions.columns import all_of
from fleetgauge.jobs.load import publish_valid_rows
from fleetgauge.operators.deliveries import (
    apply_deliveries,
    conform,
    get_latest_deliveries,
    with_rejection_reason,
)
from fleetgauge.operators.quality import STRICT_CHECKS, run_checks_by_group
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import DAILY_SCHEMA, DECLARED_SCHEMA
from fleetgauge.sources.partitioned import PartitionedTable, by_date
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.targets import Target

log = logging.getLogger(__name__)

_KEY_NOT_NULL = "sensor_id IS NOT NULL AND ts_date IS NOT NULL"


def get_keyed_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a daily table keyed by sensor and date that tracks which delivered row last updated each key."""
    schema = f"{DAILY_SCHEMA.toDDL()}, row_id bigint, delivered_at timestamp_ntz"
    return PartitionedTable(spark, path, schema, by_date("ts_month"))


def write_keyed_daily_table(daily_rows: DataFrame, path: str) -> None:
    """Overwrite the keyed daily table with the rows that have a non-null key."""
    table = get_keyed_daily_table(daily_rows.sparkSession, path)
    table.replace(conform(daily_rows.filter(_KEY_NOT_NULL), table.schema))


def upsert_deliveries(staged: DataFrame, path: str) -> int:
    """Upsert into the keyed daily table, rewriting only affected months. Return the count of skipped null-key rows."""
    get_keyed_daily_table(staged.sparkSession, path).merge(
        get_latest_deliveries(staged.filter(_KEY_NOT_NULL)), apply_deliveries
    )
    skipped_count = staged.filter(f"NOT ({_KEY_NOT_NULL})").count()
    log.info("Skipped %d staged rows without a sensor or a day", skipped_count)
    return skipped_count


def publish_valid_deliveries(
    staged: DataFrame, target: Target, quarantine_path: str
) -> DataFrame:
    """Publish all rows of the deliveries that pass every quality check, and quarantine the rest.

    Both outputs are overwritten, so each staged row ends up in exactly one of them, even after a rerun. Return
    each delivery's check statuses and published row count.
    """
    key = ["delivery_id"]
    check_results = materialize(run_checks_by_group(staged, key, STRICT_CHECKS))
    valid_deliveries = check_results.filter(
        all_of(f"{check.status_column} = 'PASS'" for check in STRICT_CHECKS)
    )
    join_lookup(staged, valid_deliveries, key, "anti").write.parquet(
        quarantine_path, mode="overwrite"
    )
    target.write(join_lookup(staged, valid_deliveries, key, "semi"))
    published_counts = (
        target.read(staged.sparkSession)
        .groupBy(key)
        .agg(count("*").alias("published_rows"))
    )
    return check_results.join(published_counts, key, "left").fillna(
        {"published_rows": 0}
    )


def publish_conforming_rows(
    staged: DataFrame, target: Target, quarantine_path: str
) -> dict[str, int]:
    """Overwrite the target with the staged rows that satisfy the declared schema, length and key constraints.

    Rejected rows are written to `quarantine_path` with a `reason` column. Return their counts by reason.
    """
    return publish_valid_rows(
        with_rejection_reason(staged), DECLARED_SCHEMA, target, quarantine_path
    )
