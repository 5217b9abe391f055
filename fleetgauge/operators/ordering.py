"""Row numbers and running totals for datasets too large to sort in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetgauge.functions.columns import named
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as the first column. `order_cols` should produce few ties.

    Range partitions are sorted in parallel and materialized so that a retried task cannot assign
    different row numbers. Only the partition row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position = monotonically_increasing_id() % _PARTITION_ID_STRIDE
    materialized_df = materialize(
        sorted_df.withColumns({"range_no": spark_partition_id(), "position": position})
    )
    row_counts = dict(materialized_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (row_counts.get(range_no, 0) for range_no in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_col = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return materialized_df.select(
        (offset_col + col("position")).alias(output_col), "*"
    ).drop("range_no", "position")


def with_running_totals(
    df: DataFrame, key_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a per-key running sum `<col>_so_far` and total `<col>_total` for each of `sum_cols`.

    `order_col` must be unique within a key. To support groups of any size, rows are range-partitioned;
    each partition is summed independently and offset by the key's sum over the preceding partitions.
    """
    materialized_df = materialize(
        df.repartitionByRange(*key_cols, order_col).withColumn(
            "range_no", spark_partition_id()
        )
    )
    partition_by = f"PARTITION BY {', '.join(key_cols)}"
    partition_aggs, running_sums = {}, {}
    for name in sum_cols:
        partition_aggs[f"{name}_so_far"] = (
            f"sum(sum({name})) OVER ({partition_by} ORDER BY range_no) - sum({name})"
        )
        partition_aggs[f"{name}_total"] = f"sum(sum({name})) OVER ({partition_by})"
        running_sums[f"{name}_so_far"] = expr(
            f"{name}_so_far + sum({name}) OVER ({partition_by}, range_no ORDER BY {order_col})"
        )
    offsets_df = materialized_df.groupBy(*key_cols, "range_no").agg(
        *named(**partition_aggs)
    )
    return join_lookup(
        materialized_df, offsets_df, [*key_cols, "range_no"], "inner"
    ).withColumns(running_sums)
