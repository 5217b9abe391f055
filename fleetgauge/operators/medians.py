"""Exact medians for groups of any size. Even-sized groups use the mean of the two middle values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.columns import named
from fleetgauge.operators.ordering import with_running_totals
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_keys,
    split_skewed_rows,
)


def compute_group_medians(
    df: DataFrame, key_cols: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the `median` and count (`size`) of the non-null `value`s for each key."""
    values_df = df.select(*key_cols, "value").filter("value IS NOT NULL")
    non_skewed_df, skewed_df = split_skewed_rows(
        values_df, find_skewed_keys(values_df, key_cols, max_group_rows)
    )
    medians_df = (
        non_skewed_df.groupBy(*key_cols)
        .agg(*named(size="count(*)", ordered="sort_array(collect_list(value))"))
        .selectExpr(
            *key_cols,
            "size",
            "(ordered[(size - 1) DIV 2] + ordered[size DIV 2]) / 2 AS median"
        )
    )
    return (
        medians_df
        if skewed_df is None
        else medians_df.unionByName(compute_medians_by_rank(skewed_df, key_cols))
    )


def compute_medians_by_rank(values_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute medians for skewed keys, locating the middle ranks with range-partitioned cumulative value counts."""
    value_counts_df = values_df.groupBy(*key_cols, "value").agg(*named(n="count(*)"))
    return (
        with_running_totals(value_counts_df, key_cols, "value", ["n"])
        .filter("n_total BETWEEN 2 * (n_so_far - n) AND 2 * n_so_far")
        .groupBy(*key_cols)
        .agg(*named(size="max(n_total)", median="avg(value)"))
    )
