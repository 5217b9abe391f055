"""Alerts on individual live readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators.cleaning import is_out_of_range
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import CHANNEL_KEY


def compute_alert_baselines(valid: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return the mean and standard deviation of each channel's GOOD readings.

    Channels are excluded if those readings are constant or number fewer than `min_readings`.
    """
    statistics = named(
        mean="avg(value)",
        std="stddev_samp(value)",
        n="count(*)",
        varies="min(value) < max(value)",
    )
    channels = valid.filter("status = 'GOOD'").groupBy(*CHANNEL_KEY).agg(*statistics)
    return channels.filter(col("varies") & (col("n") >= min_readings)).drop(
        "n", "varies"
    )


def alerts(
    messages: DataFrame, baselines: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Return the cleaned messages that trigger an alert, each with the first matching reason."""
    z_score = f"IF({is_finite('value')}, try_divide(value - mean, std), NULL)"
    reason = f"""CASE WHEN {is_out_of_range()} THEN 'out_of_range'
        WHEN is_bad = 1 THEN 'bad_status'
        WHEN abs({z_score}) > {deviations} THEN 'deviation' END"""
    return (
        join_lookup(messages, baselines, CHANNEL_KEY)
        .selectExpr(
            "message_id",
            *CHANNEL_KEY,
            "ts_date",
            "value",
            *alias_expressions(reason=reason, z_score=z_score),
        )
        .filter("reason IS NOT NULL")
    )
