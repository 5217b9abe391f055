"""EWMA and CUSUM control charts over each channel's peaks. Window functions cannot express these recurrences.

Spark collects one row per channel; NumPy then vectorizes each step across all channels in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetgauge.functions.series import SeriesBatch, to_list_array, to_struct_array
from fleetgauge.schema import CHANNEL_KEY

_ALARMS_SCHEMA = "array<struct<position: bigint, up: boolean, score: double, mean: double, std: double>>"


def smoothed_values(series_df: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Compute each channel's exponentially weighted moving average (EWMA) from `collect_channel_series` output.

    `surprise` is the difference between each peak and the previous smoothed value.
    """

    @arrow_udf("array<double>")
    def compute_ewma(peaks: pa.Array) -> pa.Array:
        batch = SeriesBatch(peaks)
        smoothed = batch.values.copy()
        for position, (_, value_idx) in enumerate(batch.steps()):
            if position:
                smoothed[value_idx] = (
                    alpha * batch.values[value_idx]
                    + (1 - alpha) * smoothed[value_idx - 1]
                )
        return to_list_array(smoothed, batch.lengths)

    previous_expr = "slice(array_prepend(smoothed, double(NULL)), 1, size(smoothed))"
    points_expr = f"inline(arrays_zip(dates, peaks, smoothed, {previous_expr})) AS (ts_date, peak, level, previous)"
    return (
        series_df.withColumn("smoothed", compute_ewma("peaks"))
        .selectExpr(*CHANNEL_KEY, points_expr)
        .selectExpr(
            *CHANNEL_KEY,
            "ts_date",
            "peak",
            "level AS smoothed",
            "peak - previous AS surprise",
        )
    )


def level_shift_alarms(
    series_df: DataFrame,
    baseline_days: int = 20,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect level shifts in `collect_channel_series` output with a two-sided cumulative sum (CUSUM) chart.

    The first non-constant block of `baseline_days` peaks sets the baseline mean and standard deviation.
    Z-scores beyond `slack` accumulate, and a sum above `threshold` raises an alarm and starts a new baseline.
    """

    @arrow_udf(_ALARMS_SCHEMA)
    def detect_alarms(peaks: pa.Array) -> pa.Array:
        return _detect_cusum_alarms(SeriesBatch(peaks), baseline_days, slack, threshold)

    dated_alarms_expr = "transform(alarms, alarm -> struct(dates[alarm.position] AS ts_date, alarm AS alarm))"
    return (
        series_df.withColumn("alarms", detect_alarms("peaks"))
        .selectExpr(*CHANNEL_KEY, f"inline({dated_alarms_expr})")
        .selectExpr(
            *CHANNEL_KEY,
            "ts_date",
            "IF(alarm.up, 'up', 'down') AS direction",
            "alarm.score",
            "alarm.mean AS baseline_mean",
            "alarm.std AS baseline_std",
        )
    )


def _detect_cusum_alarms(
    batch: SeriesBatch, baseline_days: int, slack: float, threshold: float
) -> pa.Array:
    mean, std, upper, lower = np.zeros((4, len(batch)))
    baseline_counts = np.zeros(len(batch), dtype=int)
    # Record the baseline and the upper and lower cumulative sums at each value that raises an alarm.
    alarm_mask = np.zeros(len(batch.values), dtype=bool)
    alarm_state = np.zeros((4, len(batch.values)))

    for series_ids, value_idx in batch.steps():
        has_baseline = baseline_counts[series_ids] == baseline_days

        monitored_ids = series_ids[has_baseline]
        monitored_idx = value_idx[has_baseline]
        z_scores = (batch.values[monitored_idx] - mean[monitored_ids]) / std[
            monitored_ids
        ]
        upper[monitored_ids] = np.maximum(upper[monitored_ids] + z_scores - slack, 0)
        lower[monitored_ids] = np.maximum(lower[monitored_ids] - z_scores - slack, 0)
        exceeds_threshold = (
            np.maximum(upper[monitored_ids], lower[monitored_ids]) > threshold
        )
        alarmed_ids = monitored_ids[exceeds_threshold]
        alarmed_idx = monitored_idx[exceeds_threshold]
        alarm_mask[alarmed_idx] = True
        alarm_state[:, alarmed_idx] = (
            mean[alarmed_ids],
            std[alarmed_ids],
            upper[alarmed_ids],
            lower[alarmed_ids],
        )
        baseline_counts[alarmed_ids] = upper[alarmed_ids] = lower[alarmed_ids] = 0

        warmup_ids = series_ids[~has_baseline]
        warmup_idx = value_idx[~has_baseline]
        baseline_counts[warmup_ids] += 1
        is_ready = baseline_counts[warmup_ids] == baseline_days
        ready_ids = warmup_ids[is_ready]
        baselines = batch.values[warmup_idx[is_ready, None] - np.arange(baseline_days)]
        mean[ready_ids], std[ready_ids] = baselines.mean(axis=1), baselines.std(
            axis=1, ddof=1
        )
        baseline_counts[ready_ids[np.ptp(baselines, axis=1) == 0]] = 0

    alarm_series_ids = batch.owners()[alarm_mask]
    mean, std, upper, lower = alarm_state[:, alarm_mask]
    position = np.flatnonzero(alarm_mask) - batch.starts[alarm_series_ids]
    alarms = to_struct_array(
        position=position,
        up=upper > lower,
        score=np.maximum(upper, lower),
        mean=mean,
        std=std,
    )
    return to_list_array(alarms, np.bincount(alarm_series_ids, minlength=len(batch)))
