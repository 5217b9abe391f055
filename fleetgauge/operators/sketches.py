"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, count, expr

from fleetgauge.functions.columns import named

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2^14 registers give a standard error of 0.8% using at most 16 KB.
_HLL_LG_CONFIG_K = 14


def estimate_value_quantiles(valid_df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate `QUANTILES` per location and parameter, with a relative rank error of at most 1 / `accuracy`."""
    quantiles_agg = approx_percentile(
        "value", list(QUANTILES.values()), accuracy
    ).alias("estimates")
    quantiles_df = valid_df.groupBy("location", "parameter").agg(
        count("*").alias("readings_count"), quantiles_agg
    )
    quantile_cols = named(
        **{name: f"estimates[{index}]" for index, name in enumerate(QUANTILES)}
    )
    return quantiles_df.select("*", *quantile_cols).drop("estimates")


def build_activity_sketches(clean_df: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of sensor IDs for each location and day."""
    # Hash the IDs first because the sketch would skip an empty string.
    sketch_expr = f"hll_sketch_agg(xxhash64(sensor_id), {_HLL_LG_CONFIG_K})"
    grouped = clean_df.filter("sensor_id IS NOT NULL AND location IS NOT NULL").groupBy(
        "location", "ts_date"
    )
    return grouped.agg(*named(readings_count="count(*)", sketch=sketch_expr))


def estimate_active_sensors(sketches_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate active sensors per day and over the trailing `window_days`, from `build_activity_sketches` output."""
    window_sql = f"OVER (PARTITION BY location ORDER BY ts_date RANGE {window_days - 1} PRECEDING)"
    estimate_exprs = {
        "sensors_1d": "hll_sketch_estimate(sketch)",
        f"sensors_{window_days}d": f"hll_sketch_estimate(hll_union_agg(sketch) {window_sql})",
    }
    return sketches_df.select(
        "location", "ts_date", "readings_count", *named(**estimate_exprs)
    )


def estimate_active_sensors_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge activity sketches over a date range into reading counts and active sensor estimates per location."""
    agg_cols = named(
        readings_count="sum(readings_count)",
        sensors="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        sketches_df.filter(col("ts_date").between(start_date, end_date))
        .groupBy("location")
        .agg(*agg_cols)
    )


def find_heavy_hitter_sensors(
    clean_df: DataFrame, min_share: float = 0.01, num_counters: int = 10_000
) -> DataFrame:
    """Find non-null sensor IDs with at least `min_share` of a month's readings, using a frequent-items sketch.

    There are no false negatives. Counts are never underestimated, and are overestimated by less than
    4 / `num_counters` of the month's readings, so a sensor just below the threshold may also be returned.
    """
    if min_share * num_counters < 10:
        raise ValueError("A share this small needs more counters")
    top_k_expr = f"approx_top_k(sensor_id, {int(2 / min_share)}, {num_counters})"
    return (
        clean_df.filter("sensor_id IS NOT NULL")
        .groupBy("ts_month")
        .agg(*named(month_readings="count(*)", candidates=top_k_expr))
        .selectExpr(
            "ts_month",
            "inline(candidates) AS (sensor_id, estimated_readings)",
            "month_readings",
        )
        .filter(expr("estimated_readings / month_readings") >= min_share)
    )
