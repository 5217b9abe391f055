"""Per-channel baseline mean and standard deviation, estimated by iterative sigma clipping."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
)

from fleetgauge.functions.columns import named
from fleetgauge.functions.series import SeriesBatch, to_struct_array
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    join_lookup,
    find_skewed_keys,
    split_skewed_rows,
)
from fleetgauge.schema import CHANNEL_KEY
from fleetgauge.sources.scratch import materialize

_BASELINE_SCHEMA = """struct<readings_count: bigint, kept_count: bigint, rounds: int, baseline_mean: double,
    baseline_std: double, kept_min: double, kept_max: double>"""


def clipped_baselines(
    valid: DataFrame,
    deviations: float = 3.0,
    max_passes: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each channel's baseline by sigma clipping until convergence, for at most `max_passes` passes.

    Each pass drops values more than `deviations` standard deviations from the mean. Channels with up to
    `max_group_rows` readings are clipped in memory. Larger ones stay distributed and need one aggregation per pass.
    """
    if deviations < 1:
        raise ValueError("Fewer than one deviation could remove all values")
    values = valid.select(*CHANNEL_KEY, "value")
    non_skewed, skewed = split_skewed_rows(
        values, find_skewed_keys(values, CHANNEL_KEY, max_group_rows)
    )

    @arrow_udf(_BASELINE_SCHEMA)
    def sigma_clip(channels: pa.Array) -> pa.Array:
        return _sigma_clip_in_memory(SeriesBatch(channels), deviations, max_passes)

    channels = non_skewed.groupBy(*CHANNEL_KEY).agg(
        sigma_clip(collect_list("value")).alias("baseline")
    )
    baselines = channels.select(*CHANNEL_KEY, "baseline.*")
    if skewed is None:
        return baselines
    return baselines.unionByName(
        _sigma_clip_by_aggregates(materialize(skewed), deviations, max_passes)
    )


def _sigma_clip_in_memory(
    batch: SeriesBatch, deviations: float, max_passes: int
) -> pa.Array:
    values = batch.values
    counts = batch.lengths.astype(np.int64)
    pass_counts = np.zeros(len(batch), dtype=np.int32)
    for iteration in range(max_passes + 1):
        offsets = np.cumsum(counts) - counts
        mean = np.add.reduceat(values, offsets) / counts
        abs_deviation = np.abs(values - np.repeat(mean, counts))
        std = np.sqrt(
            np.add.reduceat(abs_deviation**2, offsets) / np.maximum(counts - 1, 1)
        )
        is_outlier = abs_deviation > np.repeat(
            np.where(std > 0, deviations * std, np.inf), counts
        )
        if iteration == max_passes or not is_outlier.any():
            break
        outlier_counts = np.add.reduceat(is_outlier, offsets, dtype=np.int64)
        pass_counts += outlier_counts > 0
        values = values[~is_outlier]
        counts = counts - outlier_counts
    return to_struct_array(
        readings_count=batch.lengths.astype(np.int64),
        kept_count=counts,
        rounds=pass_counts,
        baseline_mean=mean,
        baseline_std=pa.array(std, mask=counts == 1),
        kept_min=np.minimum.reduceat(values, offsets),
        kept_max=np.maximum.reduceat(values, offsets),
    )


def _sigma_clip_by_aggregates(
    values: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """Sigma-clip each channel with one distributed aggregation per pass.

    A channel's inliers always form a contiguous range, so only its bounds are carried between passes.
    """
    bounds = values.groupBy(*CHANNEL_KEY).agg(
        *named(readings_count="count(*)", low="min(value)", high="max(value)")
    )
    statistics = named(
        kept_count="count(*)",
        baseline_mean="avg(value)",
        baseline_std="stddev_samp(value)",
        kept_min="min(value)",
        kept_max="max(value)",
    )
    threshold = nullifzero("baseline_std") * deviations
    next_bounds = {
        "low": greatest("kept_min", col("baseline_mean") - threshold),
        "high": least("kept_max", col("baseline_mean") + threshold),
    }
    results = []
    for iteration in range(max_passes + 1):
        inliers = join_lookup(values, bounds, CHANNEL_KEY, "inner").filter(
            "value BETWEEN low AND high"
        )
        state = materialize(
            inliers.groupBy(*CHANNEL_KEY, "readings_count")
            .agg(*statistics)
            .withColumns(next_bounds)
        )
        needs_clipping = expr(
            "kept_min < kept_max AND (low > kept_min OR high < kept_max)"
        ) & lit(iteration < max_passes)
        results.append(
            state.filter(~needs_clipping)
            .withColumn("rounds", lit(iteration))
            .drop("low", "high")
        )
        bounds = state.filter(needs_clipping).select(
            *CHANNEL_KEY, "readings_count", "low", "high"
        )
        if bounds.isEmpty():
            break
    return reduce(DataFrame.unionByName, results)
