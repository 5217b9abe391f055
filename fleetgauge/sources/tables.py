"""Parquet I/O for the input tables in a data directory and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.schema import TABLE_SCHEMAS
from fleetgauge.sources.filesystem import require_path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, either a single file or a directory, from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's Parquet input, raising `FileNotFoundError` if it is missing."""
    require_path(spark, path, "Parquet input")
    return spark.read.parquet(path)


def cluster_by_sensor(daily_df: DataFrame) -> DataFrame:
    """Sort each partition by sensor, so sensor lookups can skip most row groups in the output files."""
    return daily_df.sortWithinPartitions("sensor_id")


def write_features(features: DataFrame, path: str) -> None:
    """Overwrite `path` with the feature table as Parquet."""
    cluster_by_sensor(features).write.parquet(path, mode="overwrite")
