"""Fault analysis: co-occurring parameter faults, pre-fault profiles and incident grouping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, expr, size

from fleetgauge.functions.columns import sql_string_literals, named
from fleetgauge.operators.channels import unpivot_parameters
from fleetgauge.operators.cleaning import nullify_invalid_values
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.daily import compute_daily_peaks, parameter_bit
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.skew import join_lookup
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import DAY_KEY, PARAMETERS
from fleetgauge.sources.scratch import materialize


def fault_patterns(valid_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find frequent itemsets of parameters that are bad together on at least `min_support` of all fault days.

    A day's bad parameters form an 8-bit mask, so days aggregate to at most 255 counts before subsets are enumerated.
    """
    fault_days_df = (
        valid_df.filter("is_bad = 1")
        .groupBy(*DAY_KEY)
        .agg(*named(bits=f"bit_or({parameter_bit()})"))
    )
    mask_counts_df = enable_shuffle_reuse(fault_days_df.groupBy("bits").count())
    subsets_expr = (
        "explode(filter(sequence(1, bits), subset -> subset & bits = subset)) AS subset"
    )
    names = expr(
        f"filter(array({sql_string_literals(PARAMETERS)}), (name, place) -> getbit(subset, place) = 1)"
    )
    return (
        mask_counts_df.selectExpr("count", subsets_expr)
        .groupBy("subset")
        .agg(F.sum("count").alias("fault_days"))
        .select(
            array_join(names, "+").alias("pattern"),
            size(names).alias("pattern_size"),
            "fault_days",
            (col("fault_days") / mask_counts_df.agg(F.sum("count")).scalar()).alias(
                "support"
            ),
        )
        .filter(col("support") >= min_support)
    )


def before_fault_profile(clean_df: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each channel's mean peak in the calendar days before a run of bad days with its overall mean peak."""
    daily_df = compute_daily_peaks(
        nullify_invalid_values(clean_df.filter("sensor_id IS NOT NULL"))
    )
    fault_start_expr = (
        f"any_bad > lag(any_bad, 1, 0) OVER ({SENSOR_WINDOW}) AS starts_fault"
    )
    lookback_window = f"OVER ({SENSOR_WINDOW} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    lifetime_window = f"OVER ({SENSOR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    metrics = {
        "days_before": f"count({{m}}) {lookback_window}",
        "mean_before": f"avg({{m}}) {lookback_window}",
        "usual_mean": f"avg({{m}}) {lifetime_window}",
    }
    channels_df = unpivot_parameters(
        daily_df.selectExpr("*", fault_start_expr),
        [*DAY_KEY, "starts_fault"],
        **metrics,
    )
    return channels_df.filter("starts_fault AND days_before > 0").selectExpr(
        "sensor_id",
        "ts_date AS start_date",
        "parameter",
        *metrics,
        "mean_before - usual_mean AS excess",
    )


def group_fault_incidents(daily_df: DataFrame) -> DataFrame:
    """Group bad days with a non-null sensor ID into incidents, and add the incident's statistics to each day.

    Two bad days are linked if they are consecutive days of one sensor, or the same day at one location.
    Window functions resolve all links within a location. The remaining graph has one edge per location
    change of a faulty sensor, so it is small and converges in few iterations.
    """
    bad_days_df = materialize(
        _with_fault_episode(daily_df.filter("any_bad = 1 AND sensor_id IS NOT NULL"))
    )
    edges_df = bad_days_df.selectExpr(
        "spell AS a", f"lag(spell) OVER ({SENSOR_WINDOW}) AS b", "bad_yesterday"
    )
    components_df = connected_components(
        edges_df.filter("bad_yesterday")
    ).withColumnRenamed("node", "spell")
    incident_days_df = (
        join_lookup(bad_days_df, components_df, ["spell"])
        .withColumn("incident", coalesce("root", "spell"))
        .selectExpr(
            *DAY_KEY,
            "incident.ts_date AS incident_start",
            "incident.sensor_id AS first_sensor",
        )
    )
    incident_key = ("incident_start", "first_sensor")
    incidents_df = incident_days_df.groupBy(*incident_key).agg(
        *named(
            incident_end="max(ts_date)",
            incident_rows="count(*)",
            incident_sensors="count(DISTINCT sensor_id)",
        )
    )
    return join_lookup(incident_days_df, incidents_df, incident_key, "inner")


def _with_fault_episode(bad_days_df: DataFrame) -> DataFrame:
    """Add `spell`, the ID of each bad day's fault episode.

    An episode is a run of days at one site, each linked to the previous day by a sensor that was bad on both.
    Its ID is its first date and the minimum sensor ID on that date. A sensor without a location is treated
    as its own site.
    """
    site = expr("IF(location != '', 'at ' || location, 'of ' || sensor_id)")
    continuity_flags = named(
        bad_yesterday=f"lag(ts_date) OVER ({SENSOR_WINDOW}) <=> ts_date - 1",
        same_site=f"lag(site) OVER ({SENSOR_WINDOW}) <=> site",
    )
    flagged_df = materialize(
        bad_days_df.select(*DAY_KEY, site.alias("site")).select("*", *continuity_flags)
    )
    episode_start_expr = "IF(bool_or(bad_yesterday AND same_site), NULL, struct(ts_date, min(sensor_id) AS sensor_id))"
    episodes_df = (
        flagged_df.groupBy("site", "ts_date")
        .agg(*named(opening=episode_start_expr))
        .selectExpr(
            "site",
            "ts_date",
            "max(opening) OVER (PARTITION BY site ORDER BY ts_date) AS spell",
        )
    )
    return join_lookup(flagged_df, episodes_df, ["site", "ts_date"], "inner").select(
        *DAY_KEY, "bad_yesterday", "spell"
    )
