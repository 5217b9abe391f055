"""Measure month-over-month distribution drift per location and parameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetgauge.functions.columns import named
from fleetgauge.operators.ordering import with_running_totals
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_keys,
    split_skewed_rows,
)

_SERIES_KEY = ("location", "parameter")
_SERIES_MONTH_KEY = (*_SERIES_KEY, "ts_month")


def distribution_shift(
    valid: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months per location and parameter.

    Non-skewed series are compared in memory. A series with more than `max_group_rows` readings in any month
    uses a distributed comparison instead.
    """
    values_df = valid.filter("location IS NOT NULL").select(*_SERIES_MONTH_KEY, "value")
    skewed_keys_df = find_skewed_keys(values_df, _SERIES_MONTH_KEY, max_group_rows)
    if skewed_keys_df is None:
        return _compare_in_memory(values_df)
    non_skewed_df, skewed_df = split_skewed_rows(
        values_df, skewed_keys_df.select(*_SERIES_KEY).distinct()
    )
    return _compare_in_memory(non_skewed_df).unionByName(
        _compare_by_running_totals(skewed_df)
    )


def _compare_in_memory(values_df: DataFrame) -> DataFrame:
    @arrow_udf("double")
    def compute_ks_distance(current: pa.Array, previous: pa.Array) -> pa.Array:
        pairs = zip(current, previous, strict=True)
        return pa.array(
            [_ks_statistic(np.sort(a.values), np.sort(b.values)) for a, b in pairs],
            pa.float64(),
        )

    monthly_df = enable_shuffle_reuse(
        values_df.groupBy(*_SERIES_MONTH_KEY).agg(*named(now="collect_list(value)"))
    )
    previous_month_df = monthly_df.selectExpr(
        *_SERIES_KEY, "add_months(ts_month, 1) AS ts_month", "now AS before"
    )
    count_columns = named(
        readings_count="bigint(size(now))", previous_count="bigint(size(before))"
    )
    # Spark cannot estimate the size of collected lists, so hint a sort-merge join to prevent a broadcast.
    joined_df = monthly_df.join(
        previous_month_df.hint("merge"), list(_SERIES_MONTH_KEY)
    )
    return joined_df.select(
        *_SERIES_MONTH_KEY,
        *count_columns,
        compute_ks_distance("now", "before").alias("ks_distance")
    )


def _ks_statistic(sorted_a: np.ndarray, sorted_b: np.ndarray) -> float:
    points = np.concatenate([sorted_a, sorted_b])
    return np.abs(
        sorted_a.searchsorted(points, "right") / len(sorted_a)
        - sorted_b.searchsorted(points, "right") / len(sorted_b)
    ).max()


def _compare_by_running_totals(values_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from distributed running totals.

    Each reading is counted twice: as `now` in its own month, and as `before` in the next.
    """
    stack_expr = "stack(2, ts_month, 1, 0, add_months(ts_month, 1), 0, 1) AS (ts_month, now, before)"
    grouped_by_value = values_df.selectExpr(*_SERIES_KEY, "value", stack_expr).groupBy(
        *_SERIES_MONTH_KEY, "value"
    )
    value_counts_df = grouped_by_value.agg(*named(now="sum(now)", before="sum(before)"))
    return (
        with_running_totals(
            value_counts_df, _SERIES_MONTH_KEY, "value", ["now", "before"]
        )
        .filter("now_total > 0 AND before_total > 0")
        .groupBy(
            *_SERIES_MONTH_KEY,
            *named(readings_count="now_total", previous_count="before_total")
        )
        .agg(
            *named(
                ks_distance="max(abs(now_so_far / now_total - before_so_far / before_total))"
            )
        )
    )
