"""Plans for each pipeline stage, from raw readings to the feature table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import discovered
from fleetgauge.operators import daily, features, ingest, monthly, trends
from fleetgauge.plans import inputs
from fleetgauge.schema import TREND_PARAMETERS
from fleetgauge.sources.csv_files import read_lines
from fleetgauge.sources.scratch import create_scratch_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw readings from the uploaded CSV files, skipping headers and malformed lines."""
    return ingest.parse_lines(
        read_lines(spark, inputs.write_upload_files(spark, data_dir))
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text, dates and status, and drop readings without a valid date."""
    return inputs.clean(spark, data_dir)


def daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sensor and day, with each parameter's peak, a location and a bad-status flag."""
    return inputs.days(spark, data_dir)


def daily_wide_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily table with columns discovered from the data and return it in long format."""
    path = f"{create_scratch_dir(spark, 'discovered')}/days"
    discovered.store_daily_peaks(inputs.read_dated_readings(spark, data_dir), path)
    return discovered.read_by_parameter(spark, path, ["max_value"]).filter(
        "max_value IS NOT NULL"
    )


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peaks with their previous value, delta and seven-row rolling mean."""
    peaks_df = daily.compute_daily_peaks(
        inputs.clean(spark, data_dir), TREND_PARAMETERS
    )
    return trends.with_trends(peaks_df.drop("any_bad"))


def good_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative count of bad days and current streak of good days."""
    return trends.with_streaks(
        daily.compute_daily_peaks(inputs.clean(spark, data_dir), parameters=())
    )


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and bad-reading rate per sensor, parameter and month."""
    return monthly.monthly_stats(inputs.clean(spark, data_dir))


def monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly statistics of all parameters into one row per sensor and month."""
    return monthly.build_monthly_wide(inputs.clean(spark, data_dir))


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's lifetime totals, date range and distinct counts."""
    return features.build_sensor_profile(inputs.read_dated_readings(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, with its 48 monthly columns packed into six arrays."""
    return features.pack_monthly(inputs.features(spark, data_dir))
