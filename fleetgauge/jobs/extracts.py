"""Jobs that write one derived dataset and return a DataFrame for downstream use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetgauge.operators.cleaning import (
    clean_readings,
    find_invalid_readings,
    filter_valid_readings,
)
from fleetgauge.operators.explore import filter_equal, search, build_sort_order
from fleetgauge.operators.sketches import build_activity_sketches
from fleetgauge.schema import REPORT_COLUMNS
from fleetgauge.sources.csv_files import read_csv, write_csv


def export_report(
    features: DataFrame,
    path: str,
    filters: Mapping[str, object] | None = None,
    term: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Write the report columns of all matching daily rows to CSV and return the data read back from the files.

    With `sort_by`, rows are globally sorted across the output files.
    """
    report = search(filter_equal(features, filters or {}), term).select(
        "sensor_id", *REPORT_COLUMNS
    )
    write_csv(
        (
            report.orderBy(*build_sort_order(report, sort_by, descending))
            if sort_by
            else report
        ),
        path,
    )
    return read_csv(features.sparkSession, path, report.schema)


def quarantine_invalid(readings: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid raw readings with their rejection `reason` and return the valid ones."""
    find_invalid_readings(readings).write.parquet(quarantine_path, mode="overwrite")
    return filter_valid_readings(clean_readings(readings))


def store_activity_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Write and return sketches for estimating the number of active sensors in any period."""
    build_activity_sketches(clean_readings(readings)).write.parquet(
        path, mode="overwrite"
    )
    return readings.sparkSession.read.parquet(path)
