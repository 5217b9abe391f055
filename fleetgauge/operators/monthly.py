"""Statistics of individual readings by calendar month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.functions.columns import literal, named
from fleetgauge.operators.skew import join_lookup, estimate_partition_count
from fleetgauge.schema import CHANNEL_KEY, PARAMETERS, monthly_columns

CHANNEL_MONTH_KEY = (*CHANNEL_KEY, "ts_month")
MONTHLY_AGGREGATES = {
    "avg": "avg(value)",
    "std": "stddev_samp(value)",
    "min": "min(value)",
    "max": "max(value)",
    "pct_bad": "avg(is_bad)",
    "count": "sum(1)",
}
MONTHLY_PARTIAL_AGG_SCHEMA = """sensor_id string, parameter string, ts_month date, readings bigint, bad_readings bigint,
    n bigint, total double, spread double, low double, high double"""


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Aggregate by sensor, parameter and month. Null values count as readings, and `pct_bad` is a fraction."""
    return readings.groupBy(*CHANNEL_MONTH_KEY).agg(
        *named(
            readings_count="count(*)",
            avg_value="avg(value)",
            std_value="stddev_samp(value)",
            min_value="min(value)",
            max_value="max(value)",
            pct_bad="avg(is_bad)",
        )
    )


def build_monthly_wide(
    readings: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Pivot each parameter's six monthly statistics into columns, all null if it has no readings.

    A sensor reports its parameters together, so aggregating directly into the wide row reduces the
    shuffle size even when an input split covers a single day.
    """
    agg_exprs = MONTHLY_AGGREGATES.values()
    filtered_exprs = [
        f"{expr} FILTER (WHERE parameter = {literal(p)})"
        for p in parameters
        for expr in agg_exprs
    ]
    pivot_exprs = dict(zip(monthly_columns(parameters), filtered_exprs, strict=True))
    return readings.groupBy("sensor_id", "ts_month").agg(*named(**pivot_exprs))


def month_tallies(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per channel and month that can be merged across batches of readings."""
    return readings.groupBy(*CHANNEL_MONTH_KEY).agg(
        *named(
            readings="count(*)",
            bad_readings="sum(is_bad)",
            n="count(value)",
            total="sum(value)",
            spread="var_pop(value)",
            low="min(value)",
            high="max(value)",
        )
    )


def pool_month_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates from `month_tallies`, partitioning the result by sensor and month."""
    window_sql = f"OVER (PARTITION BY {', '.join(CHANNEL_MONTH_KEY)})"
    mean_delta = F.expr(
        f"try_divide(total, n) - try_divide(sum(total) {window_sql}, sum(n) {window_sql})"
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("readings", "bad_readings", "n", "total")
    }
    variance_expr = "try_divide(sum(n * (spread + shift * shift)), sum(n))"
    grouped = (
        tallies.repartition("sensor_id", "ts_month")
        .withColumn("shift", mean_delta)
        .groupBy(*CHANNEL_MONTH_KEY)
    )
    return grouped.agg(
        *named(**sum_exprs, spread=variance_expr, low="min(low)", high="max(high)")
    )


def build_monthly_wide_from_partial_aggs(
    tallies: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the wide monthly table, partitioned by sensor, from one `month_tallies` row per channel and month."""
    metric_exprs = {
        "avg": "try_divide(total, n)",
        "std": "sqrt(try_divide(n * spread, n - 1))",
        "min": "low",
        "max": "high",
        "pct_bad": "bad_readings / readings",
        "count": "readings",
    }
    pivot_exprs = {
        f"mo_{metric}_{parameter.lower()}": f"max(IF(parameter = '{parameter}', {expr}, NULL))"
        for parameter in PARAMETERS
        for metric, expr in metric_exprs.items()
    }
    partitioned_df = tallies.repartition(
        num_partitions or estimate_partition_count(tallies), "sensor_id"
    )
    return partitioned_df.groupBy("sensor_id", "ts_month").agg(*named(**pivot_exprs))


def month_over_month(valid_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes for each channel and calendar month."""

    def build_change_expr(column: str, lag_months: int) -> str:
        frame = f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        return f"{column} - max({column}) OVER (PARTITION BY sensor_id, parameter ORDER BY month_no {frame})"

    change_cols = named(
        month_change=build_change_expr("avg_value", 1),
        pct_bad_change=build_change_expr("pct_bad", 1),
        year_change=build_change_expr("avg_value", 12),
    )
    return (
        monthly_stats(valid_df)
        .withColumn("month_no", F.expr("year(ts_month) * 12 + month(ts_month)"))
        .select(*CHANNEL_MONTH_KEY, "avg_value", "pct_bad", *change_cols)
    )


def monthly_outliers(valid_df: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return readings more than `z_threshold` standard deviations from their channel's monthly mean.

    A month's min and max determine whether it contains an outlier, so only those months are joined back.
    """
    stats_df = valid_df.groupBy(*CHANNEL_MONTH_KEY).agg(
        *named(
            month_avg="avg(value)",
            month_std="stddev_samp(value)",
            low="min(value)",
            high="max(value)",
        )
    )
    max_abs_z_score = F.expr(
        "try_divide(greatest(high - month_avg, month_avg - low), month_std)"
    )
    outlier_months_df = stats_df.filter(
        (col("low") < col("high")) & (max_abs_z_score > z_threshold)
    )
    return (
        join_lookup(valid_df, outlier_months_df, CHANNEL_MONTH_KEY, "inner")
        .withColumn("z_score", F.expr("try_divide(value - month_avg, month_std)"))
        .filter(F.abs("z_score") > z_threshold)
        .select(
            *CHANNEL_KEY,
            "ts_date",
            "value",
            "status",
            "month_avg",
            "month_std",
            "z_score",
        )
    )
