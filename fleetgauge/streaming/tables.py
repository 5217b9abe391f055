"""Streaming jobs that incrementally maintain the batch tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetgauge.functions.columns import named
from fleetgauge.operators.cleaning import clean_readings, standardize
from fleetgauge.operators.daily import (
    DAILY_PARTIAL_AGG_KEY,
    merge_daily_aggregates,
    daily_wide,
    day_tallies,
)
from fleetgauge.operators.features import sensor_health
from fleetgauge.operators.ingest import classify_lines
from fleetgauge.operators.monthly import CHANNEL_MONTH_KEY, monthly_stats
from fleetgauge.schema import DAILY_SCHEMA, DAY_KEY, PROFILE_COLUMNS, build_schema
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.partitioned import by_date
from fleetgauge.sources.scratch import cached
from fleetgauge.streaming.runner import (
    StreamJob,
    build_append_job,
    build_foreach_batch_job,
)

_HEALTH_SCHEMA = build_schema(
    ["sensor_id", *PROFILE_COLUMNS, "any_bad", "bad_cum", "good_streak_days"]
)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by `message_id` without a watermark. The state store retains one ID per message."""
    return messages_df.dropDuplicates(["message_id"])


def csv_ingest_job(lines_df: DataFrame, path: str) -> StreamJob:
    """Append uploaded lines partitioned by `outcome`: clean readings, and the raw text of malformed or undated lines.

    Clean and quarantined rows are partitions of the same sink, so each micro-batch commits both atomically.
    Use `get_ingested_readings` and `get_quarantined_lines` to separate them.
    """
    classified_df = classify_lines(lines_df).filter(
        "outcome NOT IN ('header', 'blank')"
    )
    output_df = standardize(classified_df).withColumn(
        "line_text", expr("IF(outcome = 'clean', NULL, line_text)")
    )
    return build_append_job(output_df, path, partition_by="outcome")


def get_ingested_readings(sink_df: DataFrame) -> DataFrame:
    """Return the clean readings written by `csv_ingest_job`."""
    return sink_df.filter("outcome = 'clean'").drop("file_name", "line_text", "outcome")


def get_quarantined_lines(sink_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `csv_ingest_job`, with their source file and rejection reason."""
    return sink_df.filter("outcome != 'clean'").select(
        "file_name", "line_text", *named(reason="outcome")
    )


def clean_feed_job(feed: DataFrame, path: str) -> StreamJob:
    """Clean, deduplicate and append messages that have a valid date."""
    return build_append_job(
        deduplicate_messages(clean_readings(feed)), path, partition_by="ts_month"
    )


def daily_wide_job(feed: DataFrame, path: str) -> StreamJob:
    """Maintain the daily table, upserting only the rows for the sensors and days in each micro-batch.

    Duplicate messages do not affect min or max aggregates, so no state is needed beyond the table itself.
    """
    table = KeyedTable(
        feed.sparkSession, path, DAILY_SCHEMA, DAY_KEY, by_date("ts_date")
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(daily_wide(batch_df)) as daily_df:
            table.put(
                merge_daily_aggregates(
                    table.rows_of(daily_df.select(*DAY_KEY)).unionByName(daily_df)
                )
            )

    return build_foreach_batch_job(clean_readings(feed), write_batch, table.read)


def monthly_stats_job(feed: DataFrame, path: str) -> StreamJob:
    """Maintain monthly statistics from running sums, without rereading messages or stored rows."""
    stats_df = monthly_stats(deduplicate_messages(clean_readings(feed)))
    table = KeyedTable(
        feed.sparkSession, path, stats_df.schema, CHANNEL_MONTH_KEY, by_date("ts_month")
    )
    return build_foreach_batch_job(stats_df, table.put, table.read)


def sensor_health_job(feed: DataFrame, path: str) -> StreamJob:
    """Maintain lifetime totals and the current streak for each non-null sensor ID in `<path>/sensors`.

    A late message can change a streak, so the sensors in each micro-batch are recomputed from daily aggregates.
    """
    spark = feed.sparkSession
    daily_agg_df = day_tallies(
        deduplicate_messages(clean_readings(feed).filter("sensor_id IS NOT NULL")),
        parameters=(),
    )
    daily_table = KeyedTable(
        spark, f"{path}/days", daily_agg_df.schema, DAILY_PARTIAL_AGG_KEY, "sensor_id"
    )
    health_table = KeyedTable(
        spark, f"{path}/sensors", _HEALTH_SCHEMA, ["sensor_id"], "sensor_id"
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            daily_table.put(batch_df)
            health_table.put(
                sensor_health(daily_table.rows_of(batch_df.select("sensor_id")))
            )

    return build_foreach_batch_job(daily_agg_df, write_batch, health_table.read)
