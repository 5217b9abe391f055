"""Location-level and fleet-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.extracts import store_activity_sketches
from fleetgauge.operators import (
    calibration,
    distributions,
    faults,
    fleet,
    runs,
    sketches,
)
from fleetgauge.plans import inputs
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import read_table


def location_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each parameter by location and month, with subtotals and totals."""
    return fleet.location_month_rollup(inputs.read_valid_readings(spark, data_dir))


def worst_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sensors with the most bad days per location and month, to prioritize maintenance."""
    return fleet.worst_sensors(inputs.days(spark, data_dir))


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when at least half of a location's sensors did not report, for locations with three or more sensors."""
    return fleet.site_outages(inputs.days(spark, data_dir))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with the other sensors at the same location on the same day."""
    return fleet.peer_deviation(inputs.read_valid_readings(spark, data_dir))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution shift per parameter and location."""
    return distributions.distribution_shift(inputs.read_valid_readings(spark, data_dir))


def sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's bias for calibration, controlling for conditions at its location."""
    return calibration.sensor_bias(inputs.read_valid_readings(spark, data_dir))


def fault_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of parameters whose faults frequently co-occur."""
    return faults.fault_patterns(inputs.read_valid_readings(spark, data_dir))


def fault_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bad days connected by location or time into incidents."""
    return faults.group_fault_incidents(inputs.days(spark, data_dir))


def good_run_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a healthy sensor stays fault-free for a given number of days, per location."""
    return runs.good_run_survival(inputs.days(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles per parameter and location, for setting alarm thresholds."""
    return sketches.estimate_value_quantiles(
        inputs.read_valid_readings(spark, data_dir)
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active sensor counts per location from stored sketches."""
    path = f"{create_scratch_dir(spark, 'activity')}/sketches"
    return sketches.estimate_active_sensors(
        store_activity_sketches(read_table(spark, data_dir, "readings"), path)
    )


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that account for at least 1% of a month's readings."""
    return sketches.find_heavy_hitter_sensors(inputs.clean(spark, data_dir))
