"""Streaming jobs that monitor the sensor fleet and the data quality of the feed."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, window

from fleetgauge.functions.columns import named
from fleetgauge.functions.dates import interval_literal
from fleetgauge.operators.alerts import compute_alert_baselines, alerts
from fleetgauge.operators.cleaning import clean_readings, with_parsed_date
from fleetgauge.operators.events import (
    merge_active_spans,
    alarm_bursts,
    match_fault_recoveries,
    aggregate_heartbeats,
    find_silence_gaps,
)
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import CHANNEL_KEY
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.partitioned import PartitionedTable, by_day_of, by_month_of
from fleetgauge.sources.scratch import cached, materialize
from fleetgauge.streaming.runner import StreamJob, build_foreach_batch_job
from fleetgauge.streaming.tables import deduplicate_messages

_ALERT_SCHEMA = """message_id bigint, sensor_id string, parameter string, ts_date date, value double,
    reason string, z_score double"""
_BURST_SCHEMA = "location string, first_at timestamp_ntz, last_at timestamp_ntz, bad_count bigint, sensors bigint"
_SPAN_SCHEMA = "sensor_id string, first_at timestamp_ntz, last_at timestamp_ntz"
_RECOVERY_SCHEMA = """message_id bigint, sensor_id string, parameter string, measured_at timestamp_ntz,
    recovery_id bigint, recovered_at timestamp_ntz"""


def alerts_job(feed: DataFrame, history: DataFrame, path: str) -> StreamJob:
    """Append one alert per message that is out of range, marked bad or an outlier relative to its valid `history`."""
    baselines_df = materialize(compute_alert_baselines(history))
    table = PartitionedTable(
        feed.sparkSession, path, _ALERT_SCHEMA, by_month_of("ts_date")
    )

    def write_batch(batch_df: DataFrame) -> None:
        table.append_new(alerts(batch_df, baselines_df), ["message_id"])

    return build_foreach_batch_job(clean_readings(feed), write_batch, table.read)


def bad_rate_job(
    feed: DataFrame, path: str, length: str = "24 hours", slide: str = "6 hours"
) -> StreamJob:
    """Maintain the fraction of bad readings per location over sliding event-time windows."""
    rates_df = (
        deduplicate_messages(clean_readings(feed).filter("measured_at IS NOT NULL"))
        .groupBy("location", window("measured_at", length, slide))
        .agg(*named(readings_count="count(*)", bad_count="sum(is_bad)"))
        .selectExpr(
            "location",
            "window.start AS window_start",
            "window.end AS window_end",
            "readings_count",
            "bad_count",
            "bad_count / readings_count AS pct_bad",
        )
    )
    table = KeyedTable(
        feed.sparkSession,
        path,
        rates_df.schema,
        ["location", "window_start"],
        by_month_of("window_start"),
    )
    return build_foreach_batch_job(rates_df, table.put, table.read)


def feed_quality_job(feed: DataFrame, path: str) -> StreamJob:
    """Count duplicates, invalid dates, late messages and missing or future timestamps per received date."""
    deliveries_df = with_parsed_date(feed).select(
        "message_id",
        *named(
            received_date="date(received_at)",
            days_late="datediff(received_date, ts_date)",
            clock_ahead="measured_at > received_at",
        ),
    )
    messages_df = deduplicate_messages(deliveries_df).withColumn(
        "is_message", lit(True)
    )
    counts_df = (
        messages_df.unionByName(
            deliveries_df.select("received_date"), allowMissingColumns=True
        )
        .groupBy("received_date")
        .agg(
            *named(
                deliveries="count(*) - count(is_message)",
                messages="count(is_message)",
                undated="count(is_message) - count(days_late)",
                late="count_if(days_late > 0)",
                max_days_late="greatest(max(days_late), 0)",
                no_clock="count(is_message) - count(clock_ahead)",
                clock_ahead="count_if(clock_ahead)",
            )
        )
    )
    table = KeyedTable(
        feed.sparkSession,
        path,
        counts_df.schema,
        ["received_date"],
        by_month_of("received_date"),
    )
    return build_foreach_batch_job(counts_df, table.put, table.read)


def alarm_bursts_job(
    feed: DataFrame, path: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain the bursts of BAD messages per location in `<path>/bursts`.

    BAD messages are appended to a log. Each micro-batch finds the bursts that overlap its affected locations and
    days, then re-sessionizes the log for the days those bursts cover, so a late message can merge two bursts.
    """
    spark = feed.sparkSession
    join_keys = ["location", "day"]
    alarms_df = clean_readings(feed).filter(
        "is_bad = 1 AND location IS NOT NULL AND measured_at IS NOT NULL"
    )
    alarms_df = alarms_df.select("message_id", "sensor_id", "location", "measured_at")
    log_table = PartitionedTable(
        spark, f"{path}/alarms", alarms_df.schema, by_day_of("measured_at")
    )
    bursts_table = KeyedTable(
        spark, f"{path}/bursts", _BURST_SCHEMA, ["location", "first_at"], "location"
    )

    def explode_days(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
        return df.withColumn(
            "day", expr(f"explode(sequence(date({start_expr}), date({end_expr})))")
        )

    def filter_overlapping(bursts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            explode_days(bursts_df, "first_at", "last_at")
            .join(keys_df, join_keys, "semi")
            .drop("day")
            .distinct()
        )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            log_table.append_new(batch_df, ["message_id"])
            exploded_df = explode_days(
                batch_df,
                f"measured_at - {interval_literal(gap)}",
                f"measured_at + {interval_literal(gap)}",
            )
            affected_keys_df = exploded_df.select(join_keys).distinct()
            affected_bursts_df = filter_overlapping(
                bursts_table.read(near=affected_keys_df), affected_keys_df
            )
            lookup_keys_df = affected_keys_df.union(
                explode_days(affected_bursts_df, "first_at", "last_at").select(
                    join_keys
                )
            ).distinct()
            log_df = log_table.read(
                [row.day for row in lookup_keys_df.select("day").distinct().collect()]
            )
            log_df = join_lookup(
                log_df.withColumn("day", to_date("measured_at")),
                lookup_keys_df,
                join_keys,
                "semi",
            )
            bursts_table.revise(
                affected_bursts_df,
                filter_overlapping(alarm_bursts(log_df, gap), affected_keys_df),
            )

    return build_foreach_batch_job(alarms_df, write_batch, bursts_table.read)


def silent_sensors_job(
    feed: DataFrame, path: str, gap: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Report inactivity periods longer than `gap`, including ongoing ones, using feed time rather than wall-clock time.

    Only each sensor's active spans are stored, in `<path>/spans`. Inactivity is derived from the gaps between
    and after those spans, so a sensor that stays inactive adds no work to a micro-batch.
    """
    spans_table = KeyedTable(
        feed.sparkSession,
        f"{path}/spans",
        _SPAN_SCHEMA,
        ["sensor_id", "first_at"],
        "sensor_id",
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(aggregate_heartbeats(batch_df, gap)) as heartbeats_df:
            existing_df = spans_table.rows_of(heartbeats_df.select("sensor_id"))
            spans_table.revise(
                existing_df,
                merge_active_spans(existing_df.unionByName(heartbeats_df), gap),
            )

    return build_foreach_batch_job(
        feed.select("sensor_id", "received_at"),
        write_batch,
        lambda: find_silence_gaps(spans_table.read(), gap),
    )


def fault_recovery_job(
    feed: DataFrame, path: str, within: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Match each BAD message to the GOOD message that clears it, and maintain the pairs in `<path>/pairs`.

    Messages are logged by event date. Each micro-batch rematches faults only for its own channels and affected
    days. A stream-stream join would match every fault of a high-volume sensor with all of its later messages.
    """
    spark = feed.sparkSession
    join_keys = [*CHANNEL_KEY, "day"]
    messages_df = clean_readings(feed).filter("status != 'UNKNOWN'")
    messages_df = messages_df.select(
        "message_id", *CHANNEL_KEY, "measured_at", "status"
    ).dropna()
    log_table = PartitionedTable(
        spark, f"{path}/messages", messages_df.schema, by_day_of("measured_at")
    )
    pairs_table = KeyedTable(
        spark,
        f"{path}/pairs",
        _RECOVERY_SCHEMA,
        ["message_id"],
        by_day_of("measured_at"),
    )
    window_days = math.ceil(within / timedelta(days=1))

    def write_batch(batch_df: DataFrame) -> None:
        def expand_batch_keys(days_after: int) -> DataFrame:
            days_expr = f"explode(sequence(date(measured_at) - {window_days}, date(measured_at) + {days_after})) AS day"
            return (
                batch_df.selectExpr(*CHANNEL_KEY, days_expr)
                .distinct()
                .withColumn("measured_at", col("day"))
            )

        def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
            return join_lookup(
                df.withColumn("day", to_date("measured_at")),
                keys_df.select(join_keys),
                join_keys,
                "semi",
            )

        with cached(batch_df):
            log_table.append_new(batch_df, ["message_id"])
            affected_keys_df = expand_batch_keys(0)
            lookup_keys_df = expand_batch_keys(window_days)
            pairs_df = match_fault_recoveries(
                filter_by_keys(
                    log_table.read(log_table.partitions_of(lookup_keys_df)),
                    lookup_keys_df,
                ),
                within,
            )
            pairs_table.revise(
                filter_by_keys(
                    pairs_table.read(near=affected_keys_df), affected_keys_df
                ),
                filter_by_keys(pairs_df, affected_keys_df),
            )

    return build_foreach_batch_job(messages_df, write_batch, pairs_table.read)
