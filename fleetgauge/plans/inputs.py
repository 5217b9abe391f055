"""Common input tables for plans."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.cleaning import (
    clean_readings,
    get_dated_readings,
    filter_valid_readings,
)
from fleetgauge.operators.daily import daily_wide
from fleetgauge.operators.features import feature_table
from fleetgauge.sources.csv_files import write_lines
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.targets import CatalogTable


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, data_dir, "readings"))


def read_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_dated_readings(read_table(spark, data_dir, "readings"))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(clean(spark, data_dir))


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_wide(read_dated_readings(spark, data_dir))


def features(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    return feature_table(read_dated_readings(spark, data_dir), tasks=num_partitions)


@contextmanager
def scratch_table(spark: SparkSession, label: str) -> Iterator[CatalogTable]:
    """Yield a uniquely named table in scratch space and drop it from the catalog on exit.

    DataFrames already read from the table remain usable after it is dropped.
    """
    table = CatalogTable(
        f"fleetgauge_{label}_{uuid.uuid4().hex}",
        f"{create_scratch_dir(spark, label)}/table",
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def publish_and_read_features(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    """Publish the feature table and read it back from the catalog, as a dashboard would."""
    with scratch_table(spark, label) as table:
        table.write(features(spark, data_dir))
        return table.read(spark)


def write_upload_files(
    spark: SparkSession, data_dir: str, num_files: int | None = None
) -> str:
    """Write the lines in `reading_lines` verbatim to CSV files and return the output directory."""
    output_dir = f"{create_scratch_dir(spark, 'uploads')}/csv"
    lines_df = read_table(spark, data_dir, "reading_lines")
    write_lines(
        (
            lines_df.repartition(num_files, "file_name", "line_no")
            if num_files
            else lines_df
        ),
        output_dir,
    )
    return output_dir
