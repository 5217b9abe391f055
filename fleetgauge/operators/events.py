"""Detect alarm bursts, reporting gaps and fault recoveries in timestamped messages.

Messages are pre-aggregated into time buckets. A location or sensor has at most one row per bucket regardless
of message volume, so downstream window partitions stay small.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from fleetgauge.functions.columns import named
from fleetgauge.functions.dates import interval_literal, time_bucket
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import CHANNEL_KEY

_RECOVERY_BUCKET_DURATION = timedelta(minutes=1)


def with_span_start(
    spans_df: DataFrame, partition_key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize `first_at` to `last_at` intervals at most `gap` apart, adding the session start as `span_start`."""
    window_spec = (
        f"PARTITION BY {', '.join(partition_key)} ORDER BY first_at, last_at ROWS"
    )
    previous_end_expr = (
        f"max(last_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        spans_df.selectExpr(
            "*",
            f"IF(first_at <= {previous_end_expr} + {interval_literal(gap)}, NULL, first_at) AS opening",
        )
        .selectExpr(
            "*", f"max(opening) OVER ({window_spec} UNBOUNDED PRECEDING) AS span_start"
        )
        .drop("opening")
    )


def alarm_bursts(alarms_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each location's alarms into bursts, with consecutive alarms measured at most `gap` apart."""
    sensor_buckets_df = enable_shuffle_reuse(
        alarms_df.groupBy(
            "location", *named(slot=time_bucket("measured_at", gap)), "sensor_id"
        ).agg(
            *named(
                first_at="min(measured_at)",
                last_at="max(measured_at)",
                alarms="count(*)",
            )
        )
    )
    buckets_df = sensor_buckets_df.groupBy("location", "slot").agg(
        *named(first_at="min(first_at)", last_at="max(last_at)")
    )
    span_starts_df = with_span_start(buckets_df, ["location"], gap).select(
        "location", "slot", "span_start"
    )
    return (
        join_lookup(sensor_buckets_df, span_starts_df, ["location", "slot"], "inner")
        .groupBy("location", col("span_start").alias("first_at"))
        .agg(
            *named(
                last_at="max(last_at)",
                bad_count="sum(alarms)",
                sensors="count(DISTINCT sensor_id)",
            )
        )
    )


def aggregate_heartbeats(messages_df: DataFrame, gap: timedelta) -> DataFrame:
    """Return the first and last `received_at` per sensor and time bucket.

    Buckets have length `gap`, so no longer reporting gap can fall within one.
    """
    buckets = messages_df.groupBy(
        *named(sensor_id="trim(sensor_id)", slot=time_bucket("received_at", gap))
    )
    return buckets.agg(
        *named(first_at="min(received_at)", last_at="max(received_at)")
    ).drop("slot")


def merge_active_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each sensor's intervals that overlap or are at most `gap` apart."""
    sessions = with_span_start(spans_df, ["sensor_id"], gap).groupBy(
        "sensor_id", col("span_start").alias("first_at")
    )
    return sessions.agg(F.max("last_at").alias("last_at"))


def find_silence_gaps(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Find reporting gaps in `merge_active_spans` output for sensors with a non-empty ID.

    A trailing gap counts only once the feed's latest timestamp is more than `gap` past the sensor's last message.
    """
    next_start_expr = "lead(first_at) OVER (PARTITION BY sensor_id ORDER BY first_at) AS heard_again_at"
    gaps_df = spans_df.filter("sensor_id != ''").selectExpr(
        "sensor_id", "last_at AS last_heard_at", next_start_expr
    )
    feed_end = spans_df.agg(F.max("last_at")).scalar()
    return gaps_df.filter(
        coalesce("heard_again_at", feed_end)
        > expr(f"last_heard_at + {interval_literal(gap)}")
    )


def match_fault_recoveries(
    messages_df: DataFrame, max_recovery_time: timedelta
) -> DataFrame:
    """Match each BAD message to its channel's next GOOD message, if measured within `max_recovery_time`.

    Messages are aggregated to one row per channel and timestamp. The next GOOD message is then either later in
    the same time bucket or the first in a later bucket.
    """
    event_key = [*CHANNEL_KEY, "measured_at"]
    events_df = enable_shuffle_reuse(
        messages_df.groupBy(*event_key)
        .agg(
            *named(
                good_id="min(IF(status = 'GOOD', message_id, NULL))",
                has_fault="bool_or(status = 'BAD')",
            )
        )
        .withColumn("good", expr("nvl2(good_id, struct(measured_at, good_id), NULL)"))
        .withColumn("slot", expr(time_bucket("measured_at", _RECOVERY_BUCKET_DURATION)))
    )
    lookahead_frame = "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    in_bucket_expr = f"min(good) OVER (PARTITION BY sensor_id, parameter, slot ORDER BY measured_at {lookahead_frame})"
    after_bucket_expr = f"min(min(good)) OVER (PARTITION BY sensor_id, parameter ORDER BY slot {lookahead_frame})"
    buckets_df = events_df.groupBy(*CHANNEL_KEY, "slot").agg(
        *named(after_slot=after_bucket_expr, needed="bool_or(has_fault)")
    )
    recoveries_df = (
        events_df.withColumn("in_slot", expr(in_bucket_expr))
        .filter("has_fault")
        .join(buckets_df.filter("needed"), [*CHANNEL_KEY, "slot"])
        .withColumn("next", coalesce("in_slot", "after_slot"))
        .filter(
            f"next.measured_at <= measured_at + {interval_literal(max_recovery_time)}"
        )
        .selectExpr(
            *event_key,
            "next.good_id AS recovery_id",
            "next.measured_at AS recovered_at",
        )
    )
    return join_lookup(
        messages_df.filter("status = 'BAD'").select("message_id", *event_key),
        recoveries_df,
        event_key,
    )
