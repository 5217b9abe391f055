"""Dashboard queries for sensor lists, histories, summaries and filter options."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct, to_json

from fleetgauge.functions.columns import named
from fleetgauge.functions.numbers import round_for_display
from fleetgauge.operators.ordering import with_row_number
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import SERVED_COLUMNS, SUMMARY_PARAMETERS

DEFAULT_ROW_LIMIT = 1000
MAX_ROW_LIMIT = 10_000


def list_sensors(daily_df: DataFrame) -> DataFrame:
    """List all sensors, numbered in ID order, with their minimum location value. `total_readings` counts days."""
    sensors_df = daily_df.groupBy("sensor_id").agg(
        *named(location="min(location)", total_readings="count(*)")
    )
    return with_row_number(sensors_df, [asc_nulls_last("sensor_id")], "list_no")


def get_sensor_history(
    features_df: DataFrame, sensor_id: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return a sensor's earliest rows in date order (empty if unknown). The ID filter is pushed down to the scan."""
    history_df = features_df.filter(col("sensor_id") == sensor_id).selectExpr(
        *SERVED_COLUMNS
    )
    return history_df.orderBy("ts_date").limit(validate_limit(limit))


def filter_requested_sensors(
    features_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Semi-join the features to the requests on exact sensor ID. Only the IDs are shuffled."""
    # `enable_shuffle_reuse` hides the IDs' partitioning, so they are shuffled to the table's buckets, not vice versa.
    sensor_ids_df = enable_shuffle_reuse(requests_df.select("sensor_id").distinct())
    return features_df.join(sensor_ids_df.hint("shuffle_hash"), "sensor_id", "semi")


def get_sensor_histories(
    features_df: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the earliest `limit` daily rows for each non-null sensor ID."""
    return (
        features_df.filter("sensor_id IS NOT NULL")
        .selectExpr(*SERVED_COLUMNS, f"row_number() OVER ({SENSOR_WINDOW}) AS day_no")
        .filter(col("day_no") <= validate_limit(limit))
        .drop("day_no")
    )


def summarize_sensors(
    features_df: DataFrame, sensor_id: str | None = None
) -> DataFrame:
    """Summarize modal location, date range, bad percentages and mean daily peaks for one or all non-null sensor IDs."""
    sensor_filter = (
        col("sensor_id").isNotNull()
        if sensor_id is None
        else col("sensor_id") == sensor_id
    )
    measures = [parameter.lower() for parameter in SUMMARY_PARAMETERS]
    reported_parameters_sql = ", ".join(
        f"IF(count({name.lower()}) > 0, '{name}', NULL)" for name in SUMMARY_PARAMETERS
    )
    mean_entries_sql = ", ".join(
        f"'{measure}', {round_for_display(f'avg({measure})')}" for measure in measures
    )
    summary_aggs = named(
        location="mode(location, true)",
        days_of_data="count(*)",
        first_reading="min(ts_date)",
        last_reading="max(ts_date)",
        total_readings="max(total_readings)",
        total_bad="max(total_bad)",
        total_pct_bad=round_for_display("zeroifnull(max(total_pct_bad)) * 100"),
        days_active="max(days_active)",
        bad_days_count="count_if(any_bad = 1)",
        pct_bad_days=round_for_display("zeroifnull(avg(any_bad)) * 100"),
        parameters=f"array_compact(array({reported_parameters_sql}))",
        avg_values=f"map_filter(map({mean_entries_sql}), (measure, mean) -> mean IS NOT NULL)",
    )
    return features_df.filter(sensor_filter).groupBy("sensor_id").agg(*summary_aggs)


def location_facets(daily_df: DataFrame) -> DataFrame:
    """Return the sorted distinct locations for each non-null sensor ID (at most one per calendar day)."""
    grouped = daily_df.filter("sensor_id IS NOT NULL").groupBy("sensor_id")
    return grouped.agg(*named(locations="sort_array(collect_set(location))"))


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the `json` column, including null fields."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}).alias("json"))


def validate_limit(limit: int) -> int:
    if not 1 <= limit <= MAX_ROW_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_ROW_LIMIT}, not {limit}")
    return limit
