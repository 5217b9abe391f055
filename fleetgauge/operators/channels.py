"""Daily peak time series per channel, where a channel is a sensor and parameter pair.

Daily rows are shuffled in wide format, which has up to eight times fewer rows, and only then unpivoted
by parameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.operators.daily import compute_daily_peaks
from fleetgauge.operators.skew import repartition_by_key
from fleetgauge.schema import CHANNEL_KEY, DAY_KEY, MEASURES, PARAMETERS

# Peak aggregation holds one row per sensor-day rather than per channel-day, so each task can handle more input.
_SHARES_PER_PEAK_TASK = 4


def unpivot_parameters(
    wide: DataFrame, keep: Sequence[str], **templates: str
) -> DataFrame:
    """Unpivot to one row per input row and `parameter`, with one column per SQL template.

    `{m}` is the placeholder for the measure. Unlike `unpivot`, this preserves Spark's partitioning information.
    """
    value_exprs = {
        f"{name}_{m}": template.format(m=m)
        for m in MEASURES
        for name, template in templates.items()
    }
    stack_args = ", ".join(
        f"'{parameter}', "
        + ", ".join(f"{name}_{parameter.lower()}" for name in templates)
        for parameter in PARAMETERS
    )
    stack_expr = (
        f"stack({len(PARAMETERS)}, {stack_args}) AS (parameter, {', '.join(templates)})"
    )
    return wide.selectExpr(*keep, *alias_expressions(**value_exprs)).selectExpr(
        *keep, stack_expr
    )


def compute_channel_peaks(valid: DataFrame) -> DataFrame:
    """Return each channel's daily `peak`, partitioned by sensor so that per-channel work needs no further shuffle.

    Readings are aggregated after a shuffle by sensor and day. With map-side aggregation, a task would hold every
    sensor-day in its input split, which is nearly one per reading if a day's readings are spread across files.
    """
    readings = repartition_by_key(valid, *DAY_KEY, shares=_SHARES_PER_PEAK_TASK)
    daily_peaks = repartition_by_key(compute_daily_peaks(readings), "sensor_id")
    return unpivot_parameters(daily_peaks, DAY_KEY, peak="{m}").filter(
        "peak IS NOT NULL"
    )


def collect_channel_series(valid: DataFrame) -> DataFrame:
    """Return one row per channel with date-ordered `dates` and `peaks` arrays, at most one entry per calendar day."""
    series_aggs = named(
        days=f"sort_array(collect_list(struct(ts_date, {', '.join(MEASURES)})))"
    )
    sensors = compute_daily_peaks(valid).groupBy("sensor_id").agg(*series_aggs)
    channels = unpivot_parameters(
        sensors, ["sensor_id"], dates="days.ts_date", peaks="days.{m}"
    )
    non_null_points = (
        "filter(arrays_zip(dates, peaks), point -> point.peaks IS NOT NULL) AS points"
    )
    return channels.selectExpr(*CHANNEL_KEY, non_null_points).selectExpr(
        *CHANNEL_KEY, "points.dates", "points.peaks"
    )
