"""Streaming sources and helpers for building and starting streaming jobs."""

import posixpath
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.schema import FEED_SCHEMA
from fleetgauge.session import apply_defaults
from fleetgauge.sources.csv_files import normalize_lines
from fleetgauge.sources.filesystem import require_path

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BYTES_PER_BATCH = 16 << 30


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a directory of Parquet files, or from a single file."""
    require_path(spark, path, "Feed")
    # The file source requires a directory or a glob, so match the exact name with a glob to support single files.
    parent_dir, name = posixpath.split(path.rstrip("/"))
    pattern = name if re.search(r"[*?\[{]", name) else f"{{{name}}}"
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **_build_source_options(files_per_batch)
    )
    return reader.parquet(posixpath.join(parent_dir, pattern))


def read_uploads(
    spark: SparkSession, upload_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV files arriving in a directory as `file_name` and `line_text` rows."""
    require_path(spark, upload_dir, "Upload folder")
    lines_df = spark.readStream.options(**_build_source_options(files_per_batch)).text(
        upload_dir, lineSep="\n"
    )
    return normalize_lines(lines_df)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and its sink table. `read` returns the table's current contents."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (e.g. '1 minute') or with `availableNow` if unset.

        State is stored off-heap in RocksDB unless the session configures its own state store provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        applied_keys = apply_defaults(self.spark, _STATE_DEFAULTS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def catch_up(self, checkpoint: str) -> DataFrame:
        """Process all available data and return the sink table."""
        self.start(checkpoint).awaitTermination()
        return self.read()


def build_foreach_batch_job(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    read_table: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each micro-batch's new and updated rows to `write_batch`, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return StreamJob(df.sparkSession, writer, read_table)


def build_append_job(df: DataFrame, path: str, partition_by: str) -> StreamJob:
    """Build a job that appends to a Parquet directory. The file sink's metadata log guarantees exactly-once writes."""
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet").partitionBy(partition_by).option("path", path)
    )
    return StreamJob(
        spark,
        writer,
        lambda: spark.read.schema(df.schema).parquet(path).select(*df.columns),
    )


def _build_source_options(files_per_batch: int | None) -> dict[str, int | str]:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    # By default, Spark ignores new files whose modification time is more than a week older than the latest file's.
    return {**rate_limit, "maxFileAge": "36500d"}
