"""Output tables, stored in the Spark catalog or in a JDBC database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.columns import literal
from fleetgauge.schema import DAY_KEY, TEXT_LENGTHS
from fleetgauge.sources.filesystem import exists, move_files, read_text, write_text
from fleetgauge.sources.partitioned import estimate_bucket_count
from fleetgauge.sources.scratch import working_folder

WRITE_MODES = ("overwrite", "append")
_NO_REASON = "none"


def _validate_write_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    return mode


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the catalog: external if `path` is set, otherwise managed in the warehouse.

    Daily rows are bucketed by sensor and sorted by sensor and day, so a single-sensor lookup scans one bucket
    and per-sensor operations need no shuffle. If unset, `buckets` is estimated from the size of the initial load.
    """

    name: str
    path: str | None = None
    buckets: int | None = None

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        spark = rows.sparkSession
        if _validate_write_mode(mode) == "append" and self._register(spark):
            num_buckets = int(self._details(spark).get("Num Buckets", 0))
        else:
            num_buckets = (
                (self.buckets or estimate_bucket_count(rows))
                if set(DAY_KEY) <= set(rows.columns)
                else 0
            )
        writer = rows.write
        if num_buckets:
            writer = (
                rows.hint("rebalance", num_buckets, "sensor_id")
                .write.bucketBy(num_buckets, "sensor_id")
                .sortBy(*DAY_KEY)
            )
        writer.saveAsTable(
            self.name,
            format="parquet",
            mode=mode,
            **({"path": self.path} if self.path else {}),
        )
        if self.path and num_buckets:
            write_text(spark, f"{self.path}/_buckets", str(num_buckets))

    @contextmanager
    def replacing(
        self, classified_df: DataFrame, tasks: int | None = None
    ) -> Iterator[DataFrame]:
        """Yield the rejected daily rows (those with a `reason`), then overwrite the table with the rest on success.

        All rows are written once to a bucketed staging directory partitioned by reason, and the accepted files are
        moved into the table. Input already partitioned by sensor into `tasks` partitions is not shuffled: each
        partition becomes a bucket, unless `buckets` specifies a different count.
        """
        spark = classified_df.sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = self.buckets or min(
            tasks or estimate_bucket_count(classified_df), max_buckets
        )
        df = classified_df.fillna(_NO_REASON, "reason")
        df = df.hint(
            "repartition" if num_buckets == tasks else "rebalance",
            num_buckets,
            "sensor_id",
        )
        with working_folder(spark, "staged") as staging_dir:
            staging_table = f"fleetgauge_staged_{uuid.uuid4().hex}"
            staging_path = f"{staging_dir}/rows"
            writer = (
                df.write.partitionBy("reason")
                .bucketBy(num_buckets, "sensor_id")
                .sortBy(*DAY_KEY)
            )
            try:
                writer.saveAsTable(staging_table, format="parquet", path=staging_path)
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            staged_df = spark.read.schema(classified_df.schema).parquet(staging_path)
            yield staged_df.filter(staged_df.reason != _NO_REASON)

            empty_df = staged_df.drop("reason").limit(0)
            accepted_path = f"{staging_path}/reason={_NO_REASON}"
            replace(self, buckets=num_buckets).write(empty_df)
            if exists(spark, accepted_path) and not move_files(
                spark, accepted_path, self._details(spark)["Location"]
            ):
                self.write(spark.read.parquet(accepted_path), "append")
            spark.catalog.refreshTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        self._register(spark)
        return spark.table(self.name)

    def _details(self, spark: SparkSession) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }

    def _register(self, spark: SparkSession) -> bool:
        """Register a previous session's files if the catalog has no entry for them. Return whether the table exists."""
        if spark.catalog.tableExists(self.name):
            return True
        if not (self.path and exists(spark, f"{self.path}/*.parquet")):
            return False
        schema_ddl = spark.read.parquet(self.path).schema.toDDL()
        num_buckets = read_text(spark, f"{self.path}/_buckets")
        bucket_clause = (
            num_buckets
            and f"CLUSTERED BY (sensor_id) SORTED BY ({', '.join(DAY_KEY)}) INTO {int(num_buckets)} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {literal(self.path)}"
        )
        return True


@dataclass(frozen=True)
class JdbcTable:
    """A database table, read and written over at most `connections` JDBC connections.

    `options` are Spark's JDBC options, such as `user`, `password` and `createTableColumnTypes`. With `truncate`
    set to true, an overwrite preserves the table definition. A `keyed` table is instead recreated on every
    overwrite, with sensor and day as its primary key and with the declared VARCHAR lengths. Reads are
    range-partitioned on `split_by` if the table has that column.
    """

    url: str
    name: str
    jdbc_driver: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_by: str = "ts_date"
    keyed: bool = False

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        if _validate_write_mode(mode) == "overwrite" and self.keyed:
            self._create_keyed(rows)
            mode = "append"
        # Use repartition because coalesce would also reduce the parallelism of the upstream computation.
        writer = (
            rows.repartition(self.connections)
            .write.format("jdbc")
            .option("batchsize", 10_000)
        )
        writer.options(**self._connection(), dbtable=self.name).save(mode=mode)

    def read(self, spark: SparkSession) -> DataFrame:
        def read_jdbc(**options) -> DataFrame:
            return (
                spark.read.format("jdbc").options(**self._connection()).load(**options)
            )

        unpartitioned_df = read_jdbc(dbtable=self.name)
        if self.split_by not in unpartitioned_df.columns:
            return unpartitioned_df
        column = f'"{self.split_by}"'
        lower_bound, upper_bound = read_jdbc(
            query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.name}"
        ).first()
        if lower_bound == upper_bound:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": self.split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return read_jdbc(
            dbtable=self.name, numPartitions=self.connections, **partition_options
        )

    def _create_keyed(self, rows: DataFrame) -> None:
        """Create an empty table using Spark's JDBC dialect, then add the primary key, which Spark cannot declare."""
        column_types = ", ".join(
            f"{name} VARCHAR({max_length})"
            for name, max_length in TEXT_LENGTHS.items()
            if name in rows.columns
        )
        options = {
            "createTableColumnTypes": column_types,
            **self._connection(),
            "truncate": "false",
        }
        rows.limit(0).write.format("jdbc").options(**options, dbtable=self.name).save(
            mode="overwrite"
        )

        java = rows.sparkSession._jvm.java
        properties = java.util.Properties()
        key_columns = [f'"{name}"' for name in DAY_KEY]
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            for name in key_columns:
                connection.createStatement().execute(
                    f"ALTER TABLE {self.name} ALTER COLUMN {name} SET NOT NULL"
                )
            connection.createStatement().execute(
                f"ALTER TABLE {self.name} ADD PRIMARY KEY ({', '.join(key_columns)})"
            )
        finally:
            connection.close()

    def _connection(self) -> dict[str, str]:
        return {"url": self.url, "driver": self.jdbc_driver, **self.options}


Target = CatalogTable | JdbcTable


def build_jdbc_table(
    url: str | None,
    name: str | None,
    jdbc_driver: str | None,
    options: Mapping[str, str] | None = None,
    **settings,
) -> JdbcTable | None:
    """Build a `JdbcTable`, or return None if `url`, `name` or `jdbc_driver` is missing."""
    return (
        JdbcTable(url, name, jdbc_driver, options or {}, **settings)
        if url and name and jdbc_driver
        else None
    )
