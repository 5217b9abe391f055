"""Version history of the loggers' daily rows, for point-in-time queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct

from fleetgauge.schema import DAY_KEY, TABLE_SCHEMAS
from fleetgauge.sources.partitioned import PartitionedTable, by_month_of


class VersionedDailyTable:
    """Versioned table of staged rows. Each is valid from its delivery until the next one for its sensor and day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, TABLE_SCHEMAS["staged_days"], by_month_of("ts_date")
        )

    def append(self, staged: DataFrame) -> None:
        """Append rows with a non-null sensor and date that are not already stored. Existing data is not rewritten."""
        self._table.append_new(staged.dropna(subset=list(DAY_KEY)), ["row_id"])

    def history(self) -> DataFrame:
        """Return all stored versions with `valid_to`, the next version's delivery time or null. `row_id` breaks ties."""
        valid_to_expr = "lead(delivered_at) OVER (PARTITION BY sensor_id, ts_date ORDER BY delivered_at, row_id)"
        return self._table.read().withColumn("valid_to", expr(valid_to_expr))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version that was valid at `timestamp` for each sensor and day."""
        return _get_snapshot_as_of(self._table.read(), timestamp)

    def compact(self, cutoff: datetime) -> None:
        """Drop versions superseded at or before `cutoff`, rewriting only the affected monthly partitions."""

        def drop_superseded(existing: DataFrame, _: DataFrame) -> DataFrame:
            return _get_snapshot_as_of(existing, cutoff).unionByName(
                existing.filter(~_is_delivered_as_of(cutoff))
            )

        restated_keys = (
            self._table.read()
            .filter(_is_delivered_as_of(cutoff))
            .groupBy(*DAY_KEY)
            .count()
            .filter("count > 1")
        )
        self._table.merge(restated_keys, drop_superseded)


def _is_delivered_as_of(timestamp: datetime) -> Column:
    return col("delivered_at") <= lit(timestamp.isoformat()).cast("timestamp_ntz")


def _get_snapshot_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    latest = max_by(struct(*versions.columns), struct("delivered_at", "row_id")).alias(
        "latest"
    )
    return (
        versions.filter(_is_delivered_as_of(timestamp))
        .groupBy(*DAY_KEY)
        .agg(latest)
        .select("latest.*")
    )
