"""Dashboard queries: listings, histories, summaries, filtering, search, pagination and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.extracts import export_report
from fleetgauge.jobs.load import publish_with_constraints
from fleetgauge.operators import explore, requests, serving
from fleetgauge.operators.features import pack_monthly
from fleetgauge.operators.skew import estimate_partition_count
from fleetgauge.plans import inputs
from fleetgauge.schema import DAY_KEY, REPORT_COLUMNS, SERVED_COLUMNS
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import read_table

SEARCH_TERMS = ("ÉBREN", "velmora w", "2024-02-2", "37.25", "%")


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sensors ordered by ID, with a location and day count for each."""
    return serving.list_sensors(inputs.days(spark, data_dir))


def sensor_history(
    spark: SparkSession, data_dir: str, limit: int = serving.DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return each sensor's earliest daily rows from the published table, with monthly columns packed."""
    return pack_monthly(
        serving.get_sensor_histories(
            inputs.publish_and_read_features(spark, data_dir, "history"), limit
        )
    )


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor in the published table: most frequent location, period, bad percentages and mean peaks."""
    return serving.summarize_sensors(
        inputs.publish_and_read_features(spark, data_dir, "summary")
    )


def location_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location filter options for each sensor."""
    return serving.location_facets(inputs.days(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each history request is valid and matches a known sensor, and which days it returns."""
    day_keys_df = inputs.clean(spark, data_dir).select(*DAY_KEY).distinct()
    return requests.request_outcomes(
        day_keys_df, read_table(spark, data_dir, "view_requests")
    )


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of the published table for each dashboard request."""
    features_df = inputs.publish_and_read_features(spark, data_dir, "pages")
    return requests.build_dashboard_pages(
        features_df, read_table(spark, data_dir, "view_requests")
    )


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's filter options and page from the published table, with labels and rounded values."""
    features_df = inputs.publish_and_read_features(spark, data_dir, "views")
    return requests.build_dashboard_views(
        features_df, read_table(spark, data_dir, "view_requests")
    )


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table with its key constraint and look up requested sensors, with monthly columns packed."""
    num_partitions = estimate_partition_count(read_table(spark, data_dir, "readings"))
    features_df = inputs.features(spark, data_dir, num_partitions)
    with inputs.scratch_table(spark, "keyed") as table:
        publish_with_constraints(
            features_df,
            table,
            f"{create_scratch_dir(spark, 'keyed')}/rejected",
            num_partitions,
        )
        return pack_monthly(
            serving.filter_requested_sensors(
                table.read(spark), read_table(spark, data_dir, "view_requests")
            )
        )


def filter_days(
    spark: SparkSession,
    data_dir: str,
    location: str | None = "Velmora Works",
    any_bad: int | None = 0,
) -> DataFrame:
    """Return the fleet's daily rows filtered by location and status, with monthly columns packed."""
    filtered_df = explore.filter_equal(
        inputs.features(spark, data_dir), {"location": location, "any_bad": any_bad}
    )
    return pack_monthly(filtered_df.selectExpr(*SERVED_COLUMNS))


def search_days(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """For each search term, return the daily rows that contain it in any served column."""
    matches_df = explore.search_many(inputs.features(spark, data_dir), terms)
    return matches_df.select("term", *DAY_KEY, "location", "any_bad")


def sorted_page(
    spark: SparkSession,
    data_dir: str,
    column: str = "temperature",
    descending: bool = True,
    page_no: int = 3,
) -> DataFrame:
    """Return one page of the fleet's report rows sorted by `column`, with row and page counts."""
    report_df = inputs.features(spark, data_dir).select("sensor_id", *REPORT_COLUMNS)
    return explore.get_sorted_page(report_df, column, descending, page_no)


def paged_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every daily row a page number and position, ordered by location."""
    daily_df = inputs.days(spark, data_dir).select("location", *DAY_KEY, "any_bad")
    return explore.paged_listing(daily_df, "location")


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format report rows for display, with a status label, the streak and twelve rounded measures."""
    return explore.report_view(inputs.features(spark, data_dir))


def report_export(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    any_bad: int | None = 1,
) -> DataFrame:
    """Export all report rows that match the filters to CSV and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/csv"
    return export_report(
        inputs.features(spark, data_dir),
        path,
        {"location": location, "any_bad": any_bad},
    )
