"""Data quality checks and audits for uploads, readings, deliveries and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.extracts import quarantine_invalid
from fleetgauge.operators import audits, profiling, quality
from fleetgauge.operators.cleaning import get_dated_readings
from fleetgauge.operators.ingest import audit_files
from fleetgauge.operators.rules import check_rules
from fleetgauge.plans import inputs
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import read_table


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that `staged_days` contains at least one row and one sensor."""
    return quality.run_check(
        read_table(spark, data_dir, "staged_days"), quality.COMPLETENESS
    )


def check_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every staged row has a non-null sensor ID, date and location."""
    return quality.run_check(
        read_table(spark, data_dir, "staged_days"), quality.CRITICAL_NULLS
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staged values are within physically plausible ranges."""
    return quality.run_check(
        read_table(spark, data_dir, "staged_days"), quality.VALUE_RANGES
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (sensor, day) pairs in `staged_days` that would violate the table's key constraint."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "staged_days"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and summary statistics for every column of the published feature table."""
    return profiling.profile_columns(
        inputs.publish_and_read_features(spark, data_dir, "profile")
    )


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user-defined rule against the feature table."""
    return check_rules(
        inputs.features(spark, data_dir), read_table(spark, data_dir, "check_rules")
    )


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings and quarantine the rest with a rejection reason."""
    quarantine_path = f"{create_scratch_dir(spark, 'validation')}/quarantine"
    return quarantine_invalid(read_table(spark, data_dir, "readings"), quarantine_path)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line-level ingestion outcomes for each uploaded file."""
    return audit_files(read_table(spark, data_dir, "reading_lines"))


def hidden_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range readings and report whether the range check on daily peaks misses them."""
    return audits.hidden_range_violations(inputs.clean(spark, data_dir))


def conflicting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where daily aggregation masks repeated readings or conflicting locations."""
    return audits.conflicting_days(inputs.clean(spark, data_dir))


def late_data_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows that the feed's new and late-arriving readings would insert or update."""
    feed_df = get_dated_readings(read_table(spark, data_dir, "reading_feed"))
    return audits.late_data_changes(
        inputs.read_dated_readings(spark, data_dir), feed_df
    )


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each misspelled sensor ID to its likely canonical ID."""
    return audits.sensor_id_variants(inputs.clean(spark, data_dir))


def logger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between site loggers and sensor readings for each channel."""
    return audits.logger_agreement(
        inputs.read_valid_readings(spark, data_dir),
        read_table(spark, data_dir, "staged_days"),
    )
