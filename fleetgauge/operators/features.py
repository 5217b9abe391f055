"""Build lifetime sensor profiles and the feature table, which has one row per sensor and day.

Both accept clean readings or the output of `get_dated_readings`, which is slightly faster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.columns import alias_expressions, named, quoted
from fleetgauge.operators.cleaning import with_normalized_location
from fleetgauge.operators.daily import merge_daily_aggregates, day_tallies
from fleetgauge.operators.monthly import build_monthly_wide
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.trends import with_streaks, with_trends
from fleetgauge.schema import (
    DAY_KEY,
    MONTHLY_METRICS,
    PARAMETERS,
    TREND_PARAMETERS,
    feature_columns,
    monthly_columns,
)


def build_sensor_profile(readings_df: DataFrame) -> DataFrame:
    """Compute each sensor's lifetime totals, first and last dates, and exact distinct location and parameter counts."""
    return build_profile_from_partial_aggs(
        with_normalized_location(day_tallies(readings_df, parameters=()))
    )


def build_profile_from_partial_aggs(partial_aggs_df: DataFrame) -> DataFrame:
    """Build the same profile as `build_sensor_profile` from `day_tallies` output."""
    return partial_aggs_df.groupBy("sensor_id").agg(
        *named(
            total_readings="sum(readings)",
            total_bad="sum(bad_readings)",
            total_pct_bad="sum(bad_readings) / sum(readings)",
            first_seen_date="min(ts_date)",
            last_seen_date="max(ts_date)",
            distinct_locations="count(DISTINCT location)",
            distinct_parameters="bit_count(bit_or(parameter_bits)) + count(DISTINCT unusual_parameter)",
            days_active="datediff(max(ts_date), min(ts_date)) + 1",
        )
    )


def sensor_health(partial_aggs_df: DataFrame) -> DataFrame:
    """Return each sensor's profile with its latest `any_bad` flag, cumulative bad days and good streak.

    Takes `day_tallies` output. Null sensor IDs are excluded.
    """
    daily_df = with_streaks(
        partial_aggs_df.groupBy(*DAY_KEY).agg(*named(any_bad="max(any_bad)"))
    )
    latest_exprs = {
        name: f"max_by({name}, ts_date)"
        for name in ("any_bad", "bad_cum", "good_streak_days")
    }
    return build_profile_from_partial_aggs(partial_aggs_df).join(
        daily_df.groupBy("sensor_id").agg(*named(**latest_exprs)), "sensor_id"
    )


def feature_table(
    readings_df: DataFrame,
    parameters: Sequence[str] = PARAMETERS,
    trend_parameters: Sequence[str] = TREND_PARAMETERS,
    tasks: int | None = None,
) -> DataFrame:
    """Compute daily peaks, trends, streaks, monthly statistics and the lifetime profile per sensor and day.

    Monthly and lifetime columns cover the full period, including later days, so they are not point-in-time
    correct. They are null when the sensor ID is null. Catalyst prunes either join, along with its
    upstream computation, from a query that uses none of its columns.

    A job that writes the whole table can set `tasks`, the partition count passed to `assemble_features`.
    """
    partial_aggs_df = enable_shuffle_reuse(
        with_normalized_location(day_tallies(readings_df, parameters))
    )
    return assemble_features(
        partial_aggs_df,
        build_monthly_wide(readings_df, parameters),
        parameters,
        trend_parameters,
        tasks,
    )


def assemble_features(
    partial_aggs_df: DataFrame,
    monthly_df: DataFrame,
    parameters: Sequence[str] = PARAMETERS,
    trend_parameters: Sequence[str] = TREND_PARAMETERS,
    tasks: int | None = None,
) -> DataFrame:
    """Build the same table as `feature_table` from the outputs of `day_tallies` and `build_monthly_wide`.

    If `tasks` is set, the inputs are repartitioned by sensor into that many partitions, and the feature rows
    are assembled without a further shuffle.
    """

    def repartition_by_sensor(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "sensor_id") if tasks else df

    trend_parameters = [
        parameter for parameter in trend_parameters if parameter in parameters
    ]
    # Collecting each sensor's months into one map lets both joins reuse the daily rows' partitioning and sort
    # order by sensor, so wide rows are never shuffled.
    entry_expr = (
        f"(ts_month, struct({', '.join(map(quoted, monthly_columns(parameters)))}))"
    )
    monthly_maps_df = (
        repartition_by_sensor(monthly_df)
        .groupBy("sensor_id")
        .agg(*named(months=f"map_from_entries(collect_list({entry_expr}))"))
    )
    # A non-nullable struct keeps the generated code small enough for the JVM to compile.
    empty_month_expr = f"struct({', '.join(alias_expressions(**dict.fromkeys(monthly_columns(parameters), 'NULL')))})"
    return (
        merge_daily_aggregates(repartition_by_sensor(partial_aggs_df), parameters)
        .transform(with_streaks)
        .transform(with_trends, trend_parameters)
        .join(
            repartition_by_sensor(build_profile_from_partial_aggs(partial_aggs_df)),
            "sensor_id",
            "left",
        )
        .join(monthly_maps_df, "sensor_id", "left")
        .selectExpr("*", f"coalesce(months[ts_month], {empty_month_expr}) AS own_month")
        .selectExpr("*", "own_month.*")
        .selectExpr(*map(quoted, feature_columns(parameters, trend_parameters)))
    )


def pack_monthly(features_df: DataFrame) -> DataFrame:
    """Replace the flat monthly columns with one array per statistic, keeping parameters in column order."""
    column_names = features_df.columns
    monthly_names = [name for name in column_names if name.startswith("mo_")]
    array_exprs = [
        f"array({', '.join(quoted(name) for name in monthly_names if name.startswith(f'mo_{metric}_'))}) AS mo_{metric}"
        for metric in MONTHLY_METRICS
    ]
    other_columns = [quoted(name) for name in column_names if name not in monthly_names]
    insert_index = column_names.index(monthly_names[0])
    return features_df.selectExpr(
        *other_columns[:insert_index], *array_exprs, *other_columns[insert_index:]
    )
