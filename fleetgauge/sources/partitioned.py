"""Hive-style partitioned Parquet tables with partition-level updates."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, DateType, IntegerType, StructField, StructType

from fleetgauge.functions.columns import all_of
from fleetgauge.sources.filesystem import exists, read_text, write_text
from fleetgauge.sources.scratch import cached

_BYTES_PER_BUCKET = 128 << 20
_STAGED, _APPLIED = "staged", "applied"


@dataclass(frozen=True)
class Partitioning:
    """A non-null partition column and the SQL expression that derives it from a row's key."""

    column: str
    data_type: DataType
    expression: str


def by_date(column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(column, DateType(), column)


def by_day_of(timestamp_col: str) -> Partitioning:
    """Partition by the calendar day of a `timestamp_ntz` column."""
    return Partitioning("day", DateType(), f"CAST({timestamp_col} AS DATE)")


def by_month_of(day: str) -> Partitioning:
    """Partition by month, for tables where daily partitions would produce small files."""
    return Partitioning("month", DateType(), f"trunc(CAST({day} AS DATE), 'month')")


def by_hash_of(column: str, buckets: int) -> Partitioning:
    """Partition by hash bucket. This does not limit parallelism: a large bucket spans multiple tasks and files."""
    return Partitioning("bucket", IntegerType(), f"pmod(hash({column}), {buckets})")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the query plan's largest input without running a job. Return 0 if no size is known."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    # Spark reports Long.MaxValue for inputs of unknown size.
    return max((size for size in sizes if size < 2**62), default=0)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count: one per 128 MB of the largest input, and at least one per core."""
    spark = rows.sparkSession
    num_buckets = max(
        math.ceil(estimate_input_bytes(rows) / _BYTES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


class PartitionedTable:
    """A partitioned table compatible with any Parquet reader. Concurrent writers are not supported.

    Spark overwrites partitions by deleting and renaming, so a crash at that point can lose existing rows.
    A merge therefore stages the complete new partitions under `_merge` first. Until the overwrite completes,
    `read` uses the staged partitions, and the next writer finishes any interrupted merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.names
        self.partitioning = partitioning

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        df = self._read_folders(self.path, partition_glob)
        if read_text(self.spark, self._state_path) == _STAGED:
            staged_df = self._read_folders(self._staging_path, partition_glob)
            df = df.filter(
                ~col(self.partitioning.column).isin(self.partitions_of(staged_df))
            ).union(staged_df)
        return df.selectExpr(*self.columns)

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of `rows`: at most one per calendar day or bucket."""
        return [
            row[0]
            for row in rows.selectExpr(self.partitioning.expression)
            .distinct()
            .collect()
        ]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._save(self._laid_out(rows), self.path, "overwrite", "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Use only for data that can be recomputed after a crash."""
        self._finish_merge()
        self._save(self._laid_out(rows), self.path, "overwrite", "dynamic")

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`.

        The merge is safe to retry as long as `merge_fn` is idempotent.
        """
        self._finish_merge()
        if not self._has_partitions():
            self.replace_partitions(merge_fn(self.read([]), changes))
            return
        with cached(changes):
            if affected_partitions := self.partitions_of(changes):
                merged_df = merge_fn(self.read(affected_partitions), changes)
                self._save(
                    self._laid_out(merged_df), self._staging_path, "overwrite", "static"
                )
                write_text(self.spark, self._state_path, _STAGED)
        self._finish_merge()

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate by `key` and append only new keys. Idempotent; existing data is never rewritten."""
        self._finish_merge()
        deduped_df = rows.dropDuplicates(list(key))
        if not self._has_partitions():
            self._save(self._laid_out(deduped_df), self.path, "append", "static")
            return
        with cached(deduped_df):
            new_df = _anti_join(
                deduped_df, self.read(self.partitions_of(deduped_df)), key
            )
            self._save(self._laid_out(new_df), self.path, "append", "static")

    @property
    def _staging_path(self) -> str:
        return f"{self.path}/_merge/rows"

    @property
    def _state_path(self) -> str:
        return f"{self.path}/_merge/state"

    def _read_folders(self, root: str, partition_glob: str) -> DataFrame:
        path_glob = f"{root}/{self.partitioning.column}={partition_glob}"
        return (
            self._load(root, path_glob)
            if exists(self.spark, path_glob)
            else self._no_rows()
        )

    def _finish_merge(self) -> None:
        if read_text(self.spark, self._state_path) == _STAGED:
            self._save(
                self._load(self._staging_path), self.path, "overwrite", "dynamic"
            )
            write_text(self.spark, self._state_path, _APPLIED)

    def _has_partitions(self) -> bool:
        return exists(self.spark, f"{self.path}/{self.partitioning.column}=*")

    def _stored_schema(self) -> StructType:
        column = self.partitioning.column
        fields = [field for field in self.schema if field.name != column]
        return StructType([*fields, StructField(column, self.partitioning.data_type)])

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self._stored_schema()
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def _load(self, root: str, path_glob: str | None = None) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", root)
            .parquet(path_glob or root)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        column = self.partitioning.column
        rows = rows.selectExpr(*self.columns).withColumn(
            column, expr(self.partitioning.expression)
        )
        return rows.hint("rebalance", column)

    def _save(self, rows: DataFrame, path: str, mode: str, overwrite_mode: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode=mode, partitionBy=self.partitioning.column)


def _anti_join(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `others`, using null-safe equality."""
    other_keys = others.selectExpr(*(f"{name} AS other_{name}" for name in key))
    return rows.join(
        other_keys, expr(all_of(f"{name} <=> other_{name}" for name in key)), "anti"
    )
