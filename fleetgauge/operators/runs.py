"""Gaps-and-islands analysis of daily sensor data: gaps, faults, healthy runs, location history and stuck values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetgauge.functions.columns import any_of, named
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import CHANNEL_KEY, DAY_KEY


def collapse_runs(
    days: DataFrame,
    key: Sequence[str],
    value: str,
    *,
    lone_days: bool = True,
    **aggregates: str,
) -> DataFrame:
    """Collapse each key's consecutive days with the same value into runs. Missing days do not break a run.

    Each run has a 1-based `run_no`, the value, `start_date`, `end_date`, `days_of_data`, the given
    SQL aggregates, and `next_start`: the first day of the next run, if there is one.
    If `lone_days` is false, days that differ from both neighbors are dropped before any run is held in memory.
    """
    window_sql = f"PARTITION BY {', '.join(key)} ORDER BY ts_date"
    boundary_cols = named(
        starts_run=f"NOT ({value} <=> lag({value}) OVER ({window_sql}))",
        next_date=f"lead(ts_date) OVER ({window_sql})",
    )
    neighbor_match_exprs = (
        f"{value} <=> {window_func}({value}) OVER ({window_sql})"
        for window_func in ("lag", "lead")
    )
    return (
        days.select(
            "*",
            *boundary_cols,
            *named(run_wanted="true" if lone_days else any_of(neighbor_match_exprs)),
        )
        .filter("run_wanted")
        .withColumn(
            "run_no",
            expr(
                f"int(count_if(starts_run) OVER ({window_sql} ROWS UNBOUNDED PRECEDING))"
            ),
        )
        .groupBy(*key, "run_no")
        .agg(
            *named(
                **{value: f"min({value})"},
                start_date="min(ts_date)",
                end_date="max(ts_date)",
                days_of_data="count(*)",
                next_start="max_by(next_date, ts_date)",
                **aggregates,
            )
        )
    )


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Return the date ranges with no data for each non-null sensor ID, up to the fleet's latest date."""
    dates_df = enable_shuffle_reuse(_drop_null_sensor_ids(days).select(*DAY_KEY))
    gap_cols = named(
        gap_start="ts_date + 1",
        gap_end="coalesce(next_date - 1, today)",
        missing_days="datediff(gap_end, ts_date)",
        still_silent="next_date IS NULL",
    )
    return (
        dates_df.selectExpr("*", f"lead(ts_date) OVER ({SENSOR_WINDOW}) AS next_date")
        .withColumn("today", dates_df.agg(F.max("ts_date")).scalar())
        .select("sensor_id", *gap_cols)
        .filter("missing_days > 0")
    )


def bad_episodes(clean_df: DataFrame) -> DataFrame:
    """Return the runs of bad days for each non-null sensor ID, with the failed parameters and recovery date."""
    daily_df = (
        _drop_null_sensor_ids(clean_df)
        .groupBy(*DAY_KEY, *named(bad_parameter="IF(is_bad = 1, parameter, NULL)"))
        .agg(F.sum("is_bad").alias("bad"))
        .groupBy(*DAY_KEY)
        .agg(
            *named(
                bad="sum(bad)",
                any_bad="sum(bad) > 0",
                parameters="collect_list(bad_parameter)",
            )
        )
    )
    runs_df = collapse_runs(
        daily_df,
        ["sensor_id"],
        "any_bad",
        bad_readings="sum(bad)",
        bad_parameters="sort_array(array_distinct(flatten(collect_list(parameters))))",
    )
    return runs_df.filter("any_bad").selectExpr(
        "sensor_id",
        "start_date",
        "end_date",
        "days_of_data AS bad_days",
        "bad_readings",
        "bad_parameters",
        "next_start AS recovered_on",
    )


def sensor_reliability(days: DataFrame) -> DataFrame:
    """Compute availability, good days between faults and mean days to recovery for each non-null sensor ID."""
    runs_df = collapse_runs(
        _drop_null_sensor_ids(days),
        ["sensor_id"],
        "any_bad",
        good_days="count_if(any_bad = 0)",
    )
    return runs_df.groupBy("sensor_id").agg(
        *named(
            days_of_data="sum(days_of_data)",
            availability="sum(good_days) / sum(days_of_data)",
            episodes="sum(any_bad)",
            good_days_per_episode="try_divide(sum(good_days), sum(any_bad))",
            mean_days_to_recover="avg(datediff(next_start, start_date)) FILTER (WHERE any_bad = 1)",
            longest_good_run="max(good_days)",
        )
    )


def good_run_survival(days: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a run of good days lasts beyond each duration, per location.

    A run is assigned to the location of its first day, and is right-censored if no bad day follows it.
    """
    runs_df = collapse_runs(
        _drop_null_sensor_ids(days),
        ["sensor_id"],
        "any_bad",
        location="min_by(location, ts_date)",
    )
    durations_df = (
        runs_df.filter("any_bad = 0")
        .groupBy(
            "location",
            *named(
                duration_days="datediff(coalesce(next_start, end_date), start_date)"
            ),
        )
        .agg(*named(runs="count(*)", failures="count(next_start)"))
    )
    at_risk_window = "OVER (PARTITION BY location ORDER BY duration_days DESC)"
    survival_window = "OVER (PARTITION BY location ORDER BY duration_days)"
    survival_expr = f"IF(failures = at_risk, 0D, exp(sum(log1p(-failures / at_risk)) {survival_window}))"
    return (
        durations_df.selectExpr(
            "location",
            "duration_days",
            f"sum(runs) {at_risk_window} AS at_risk",
            "failures",
        )
        .filter("failures > 0")
        .withColumn("survival", expr(survival_expr))
    )


def location_stays(days: DataFrame) -> DataFrame:
    """Build the location history of each non-null sensor ID as validity intervals with no overlaps or gaps."""
    known_location_df = _drop_null_sensor_ids(days).filter("location IS NOT NULL")
    return collapse_runs(known_location_df, ["sensor_id"], "location").selectExpr(
        "sensor_id",
        "run_no AS stay_no",
        "location",
        "start_date AS valid_from",
        "end_date AS last_seen",
        "next_start AS valid_to",
        "days_of_data",
    )


def stuck_values(peaks_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs in the output of `compute_channel_peaks` where a channel's daily peak does not change."""
    runs_df = collapse_runs(peaks_df, CHANNEL_KEY, "peak", lone_days=False).filter(
        col("days_of_data") >= min_days
    )
    return runs_df.selectExpr(
        *CHANNEL_KEY, "start_date", "end_date", "days_of_data", "peak AS stuck_value"
    )


def _drop_null_sensor_ids(df: DataFrame) -> DataFrame:
    return df.filter("sensor_id IS NOT NULL")
