"""Write and backfill the daily table, partitioned by month so that late readings rewrite only affected partitions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.operators.cleaning import get_dated_readings
from fleetgauge.operators.daily import merge_daily_aggregates, daily_wide
from fleetgauge.schema import DAILY_SCHEMA, RAW_COLUMNS
from fleetgauge.sources.partitioned import PartitionedTable, by_date
from fleetgauge.sources.scratch import cached

log = logging.getLogger(__name__)


def get_partitioned_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, DAILY_SCHEMA, by_date("ts_month"))


def write_monthly_partitions(readings: DataFrame, path: str) -> None:
    """Overwrite the table with daily aggregates of the raw readings, partitioned by month."""
    get_partitioned_daily_table(readings.sparkSession, path).replace(
        daily_wide(get_dated_readings(readings))
    )


def backfill_months(
    readings: DataFrame, late_readings: DataFrame, path: str
) -> list[date]:
    """Rebuild the partitions affected by `late_readings` and return their months. Other partitions are untouched.

    `readings` is the data the table was built from. Each late batch's daily aggregates are stored in `_late`, so
    earlier batches need not be passed again. Existing partitions are never used as input and duplicate daily rows
    do not change a maximum, so the backfill is idempotent and a rerun repairs any partial write.
    """
    table, late_table = (
        get_partitioned_daily_table(readings.sparkSession, table_path)
        for table_path in (path, f"{path}/_late")
    )
    with cached(
        daily_wide(get_dated_readings(late_readings.select(*RAW_COLUMNS)))
    ) as late_daily:
        months = sorted(table.partitions_of(late_daily))
        late_table.append_new(late_daily, late_daily.columns)
    base_daily = daily_wide(
        get_dated_readings(readings.select(*RAW_COLUMNS)).filter(
            col("ts_month").isin(months)
        )
    )
    table.replace_partitions(
        merge_daily_aggregates(base_daily.unionByName(late_table.read(months)))
    )
    log.info("Rebuilt %d months of %s", len(months), path)
    return months
