"""Time series analytics per sensor and channel."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import (
    baselines,
    control_charts,
    faults,
    monthly,
    runs,
    timeseries,
)
from fleetgauge.operators.channels import compute_channel_peaks, collect_channel_series
from fleetgauge.operators.daily import compute_daily_peaks
from fleetgauge.plans import inputs


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a sensor did not report, including ongoing gaps."""
    return runs.reporting_gaps(
        compute_daily_peaks(inputs.clean(spark, data_dir), parameters=())
    )


def bad_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of bad days, with the failed parameters and recovery date."""
    return runs.bad_episodes(inputs.clean(spark, data_dir))


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's availability, time between failures and time to recovery."""
    return runs.sensor_reliability(
        compute_daily_peaks(inputs.clean(spark, data_dir), parameters=())
    )


def location_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's location history as validity intervals."""
    return runs.location_stays(inputs.days(spark, data_dir))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest value, its age and the latest good value."""
    return timeseries.latest_values(inputs.read_valid_readings(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel and calendar day, with forward-filled and interpolated values."""
    return timeseries.calendar_fill(
        compute_channel_peaks(inputs.read_valid_readings(spark, data_dir))
    )


def calendar_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of each channel's peaks over 7 and 30 calendar days."""
    return timeseries.calendar_rolling_means(
        inputs.read_valid_readings(spark, data_dir)
    )


def month_to_date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date and lifetime statistics as of each day."""
    return timeseries.month_to_date_stats(inputs.read_valid_readings(spark, data_dir))


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days on which a channel reported an identical peak."""
    return runs.stuck_values(
        compute_channel_peaks(inputs.read_valid_readings(spark, data_dir))
    )


def smoothed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's exponentially weighted moving average (EWMA) and daily residuals."""
    return control_charts.smoothed_values(
        collect_channel_series(inputs.read_valid_readings(spark, data_dir))
    )


def level_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each channel with a two-sided cumulative sum (CUSUM) chart."""
    return control_charts.level_shift_alarms(
        collect_channel_series(inputs.read_valid_readings(spark, data_dir))
    )


def monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than three standard deviations from their channel's monthly mean."""
    return monthly.monthly_outliers(inputs.read_valid_readings(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly mean month over month and year over year."""
    return monthly.month_over_month(inputs.read_valid_readings(spark, data_dir))


def parameter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the daily peaks of each sensor's parameters."""
    return timeseries.parameter_correlation(inputs.read_valid_readings(spark, data_dir))


def parameter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly coverage to identify channels with missing data on days when their sensor reported."""
    return timeseries.parameter_coverage(inputs.clean(spark, data_dir))


def before_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's values in the week before a fault with its baseline."""
    return faults.before_fault_profile(inputs.clean(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's baseline level and dispersion after removing outliers."""
    return baselines.clipped_baselines(inputs.read_valid_readings(spark, data_dir))


def drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each channel to detect sensor drift."""
    return timeseries.drift_trends(
        compute_channel_peaks(inputs.read_valid_readings(spark, data_dir))
    )
