"""Join and partitioning helpers for handling data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetgauge.functions.columns import all_of
from fleetgauge.sources.partitioned import estimate_input_bytes
from fleetgauge.sources.scratch import materialize_with_count, release

# Maximum number of rows per group that a single task should buffer or sort.
MAX_GROUP_ROWS = 500_000
# Roughly one million readings, at about five bytes per reading in Parquet.
_INPUT_BYTES_PER_TASK = 4 << 20


def estimate_partition_count(rows: DataFrame, shares: int = 1) -> int:
    """Estimate a partition count that bounds partition size, rounded up to a multiple of the core count.

    `shares` multiplies the target input size per task. Increase it for tasks that keep little data in memory.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        estimate_input_bytes(rows) / (_INPUT_BYTES_PER_TASK * shares * cores)
    )
    return tasks_per_core * cores or int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *key: str, shares: int = 1) -> DataFrame:
    """Repartition by key, using the partition count from `estimate_partition_count`.

    Spark sizes partitions by compressed shuffle bytes, but the data is many times larger once sorted or split.
    """
    return rows.repartition(estimate_partition_count(rows, shares), *key)


def join_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts small lookup tables. For larger ones, adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle. That is not the case for a table
    just aggregated by the join key, so null-safe keys are used to force a shuffle on each side.
    """
    key_aliases = {name: f"lookup_{name}" for name in key}
    join_condition = expr(
        all_of(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def find_skewed_keys(
    rows: DataFrame, key: Sequence[str], max_group_rows: int
) -> DataFrame | None:
    """Return keys with more than `max_group_rows` rows, or None if there are none. Triggers a Spark job."""
    key_counts = rows.groupBy(*key).count()
    skewed_keys, num_skewed = materialize_with_count(
        key_counts.filter(col("count") > max_group_rows).drop("count")
    )
    if not num_skewed:
        release(skewed_keys)
    return skewed_keys if num_skewed else None


def split_skewed_rows(
    rows: DataFrame, skewed_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed) by the keys from `find_skewed_keys`, or return (rows, None) if none."""
    if skewed_keys is None:
        return rows, None
    return join_lookup(rows, skewed_keys, skewed_keys.columns, "anti"), join_lookup(
        rows, skewed_keys, skewed_keys.columns, "semi"
    )
