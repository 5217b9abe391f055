"""Incrementally update the feature table with new and late-arriving messages, without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.cleaning import (
    clean_readings,
    get_dated_readings,
    with_normalized_location,
)
from fleetgauge.operators.daily import (
    DAILY_PARTIAL_AGG_SCHEMA,
    day_tallies,
    pool_day_tallies,
)
from fleetgauge.operators.features import assemble_features
from fleetgauge.operators.monthly import (
    CHANNEL_MONTH_KEY,
    MONTHLY_PARTIAL_AGG_SCHEMA,
    month_tallies,
    pool_month_tallies,
    build_monthly_wide_from_partial_aggs,
)
from fleetgauge.operators.skew import join_lookup, estimate_partition_count
from fleetgauge.schema import DAY_KEY, FEATURE_SCHEMA
from fleetgauge.sources.filesystem import read_text, require_path, write_text
from fleetgauge.sources.keyed import KeyedTable


class FeatureStore:
    """Stores the feature table in `features`, along with the state needed to recompute any sensor's rows.

    The state consists of daily and monthly partial aggregates of all readings, plus the processed message ids.
    A late-arriving reading changes lifetime columns on every row of its sensor, so a batch rewrites all rows
    of the affected sensors and no others.

    A batch's new messages are first staged with a batch id. Each table commits that id together with its
    update, so recovery after an interruption can tell which tables have yet to apply the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._batch_path = f"{folder}/last_batch"
        self._number_path = f"{folder}/last_batch_number"
        self.features = KeyedTable(
            spark, f"{folder}/features", FEATURE_SCHEMA, ["sensor_id"], "sensor_id"
        )
        self._days = KeyedTable(
            spark,
            f"{folder}/day_tallies",
            DAILY_PARTIAL_AGG_SCHEMA,
            DAY_KEY,
            "sensor_id",
        )
        self._months = KeyedTable(
            spark,
            f"{folder}/month_tallies",
            MONTHLY_PARTIAL_AGG_SCHEMA,
            CHANNEL_MONTH_KEY,
            "sensor_id",
        )
        self._ids = KeyedTable(
            spark,
            f"{folder}/message_ids",
            "message_id bigint",
            ["message_id"],
            "message_id",
        )

    def build(self, readings: DataFrame) -> None:
        """Rebuild the store from raw readings and clear the processed message ids."""
        write_text(self._spark, self._number_path, "0")
        dated_readings = get_dated_readings(readings)
        self._days.replace(with_normalized_location(day_tallies(dated_readings)))
        self._months.replace(month_tallies(dated_readings))
        self._ids.clear()
        daily_aggs = self._days.read()
        self.features.replace(
            _build_features_from_aggregates(
                daily_aggs,
                self._months.read(),
                num_partitions := estimate_partition_count(daily_aggs),
            ),
            buckets=num_partitions,
        )

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of raw feed messages idempotently, deduplicating on `message_id`."""
        require_path(self._spark, self._number_path, "Feature store")
        self._finish_last_batch()
        processed_ids = self._ids.rows_of(batch.select("message_id"))
        new_messages = join_lookup(
            clean_readings(batch).dropDuplicates(["message_id"]),
            processed_ids,
            ["message_id"],
            "anti",
        )
        new_messages.write.parquet(self._batch_path, mode="overwrite")
        write_text(self._spark, self._number_path, str(self.features.version + 1))
        self._finish_last_batch()

    def _finish_last_batch(self) -> None:
        batch_id = int(read_text(self._spark, self._number_path) or 0)
        if batch_id <= self.features.version:
            return
        messages = self._spark.read.parquet(self._batch_path)
        if self._ids.version < batch_id:
            self._ids.put(messages.select("message_id"), version=batch_id)
        for table, aggregate, merge_aggs in (
            (self._days, day_tallies, pool_day_tallies),
            (self._months, month_tallies, pool_month_tallies),
        ):
            if table.version < batch_id:
                table.put(
                    merge_aggs(
                        table.rows_of(messages.select(table.key)).unionByName(
                            aggregate(messages)
                        )
                    ),
                    version=batch_id,
                )
        daily_aggs, monthly_aggs = (
            table.rows_of(messages.select("sensor_id"))
            for table in (self._days, self._months)
        )
        self.features.put(
            _build_features_from_aggregates(
                daily_aggs, monthly_aggs, estimate_partition_count(daily_aggs)
            ),
            version=batch_id,
        )


def _build_features_from_aggregates(
    daily_aggs: DataFrame, monthly_aggs: DataFrame, num_partitions: int
) -> DataFrame:
    """Build feature rows from partial aggregates. Only the aggregates are shuffled, by sensor into `num_partitions`."""
    return assemble_features(
        daily_aggs,
        build_monthly_wide_from_partial_aggs(monthly_aggs, num_partitions),
        tasks=num_partitions,
    )
