"""Streaming job entry points. Each processes all available input in a scratch directory and returns its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans import inputs
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import table_path
from fleetgauge.streaming import monitoring, tables
from fleetgauge.streaming.runner import StreamJob, read_feed, read_uploads


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest CSV files in micro-batches and return the cleaned readings. Rejected lines are quarantined."""
    batch_size = spark.sparkContext.defaultParallelism
    work_dir = create_scratch_dir(spark, "stream")
    lines = read_uploads(
        spark,
        inputs.write_upload_files(spark, data_dir, num_batches * batch_size),
        batch_size,
    )
    return tables.get_ingested_readings(
        tables.csv_ingest_job(lines, f"{work_dir}/table").catch_up(f"{work_dir}/state")
    )


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and deduplicate its messages."""
    return _run_feed_job(spark, data_dir, tables.clean_feed_job)


def stream_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily wide table from the feed."""
    return _run_feed_job(spark, data_dir, tables.daily_wide_job)


def stream_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics from the feed."""
    return _run_feed_job(spark, data_dir, tables.monthly_stats_job)


def stream_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's totals and current good streak."""
    return _run_feed_job(spark, data_dir, tables.sensor_health_job)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each live reading that is out of range, marked bad, or an outlier for its sensor's history."""
    history = inputs.read_valid_readings(spark, data_dir)
    return _run_feed_job(
        spark, data_dir, lambda feed, path: monitoring.alerts_job(feed, history, path)
    )


def stream_bad_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's bad reading rate over a one-day sliding window."""
    return _run_feed_job(spark, data_dir, monitoring.bad_rate_job)


def stream_alarm_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's bad readings into bursts, so each incident produces a single notification."""
    return _run_feed_job(spark, data_dir, monitoring.alarm_bursts_job)


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than a day in the messages received from each sensor."""
    return _run_feed_job(spark, data_dir, monitoring.silent_sensors_job)


def stream_fault_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bad reading to the good reading that clears the fault within a day."""
    return _run_feed_job(spark, data_dir, monitoring.fault_recovery_job)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed quality metrics: duplicates, invalid dates, late messages and clock skew."""
    return _run_feed_job(spark, data_dir, monitoring.feed_quality_job)


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    work_dir = create_scratch_dir(spark, "stream")
    feed = read_feed(spark, table_path(data_dir, "reading_feed"))
    return job_factory(feed, f"{work_dir}/table").catch_up(f"{work_dir}/state")
