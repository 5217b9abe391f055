"""Data quality audits for issues that daily aggregation masks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, pmod, struct, xxhash64

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators.channels import unpivot_parameters
from fleetgauge.operators.cleaning import is_out_of_range
from fleetgauge.operators.daily import compute_daily_peaks, daily_wide
from fleetgauge.operators.deliveries import DELIVERED_COLUMNS, get_latest_deliveries
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    join_lookup,
    find_skewed_keys,
    split_skewed_rows,
    repartition_by_key,
    estimate_partition_count,
)
from fleetgauge.schema import CHANNEL_KEY, DAY_KEY, LIMITS, MEASURES


def hidden_range_violations(clean: DataFrame) -> DataFrame:
    """Return channel-days with out-of-range readings, flagged `hidden` if the daily peak is still in range."""
    daily_aggs = named(
        readings_count="count(*)",
        violations="count_if(violates)",
        min_value="min(value)",
        max_value="max(value)",
        hidden="NOT max_by(violates, value)",
    )
    return (
        clean.filter(col("value").isNotNull() & col("parameter").isin(*LIMITS))
        .withColumn("violates", expr(is_out_of_range()))
        .groupBy(*DAY_KEY, "parameter")
        .agg(*daily_aggs)
        .filter("violations > 0")
    )


def conflicting_days(
    clean: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return sensor-days with duplicate readings or multiple locations, excluding null sensor IDs.

    Nearly all readings are distinct, so they are compared only after the shuffle, in tasks of bounded size.
    Sensor-days with more than `max_group_rows` readings are salted by row hash, which keeps duplicates together.
    """
    readings = clean.filter("sensor_id IS NOT NULL")
    non_skewed, skewed = split_skewed_rows(
        readings, find_skewed_keys(readings, DAY_KEY, max_group_rows)
    )
    conflicts = _find_conflicts_by_key(non_skewed, DAY_KEY)
    if skewed is None:
        return conflicts
    salt = pmod(
        xxhash64("location", "parameter", "value", "status"),
        estimate_partition_count(readings),
    )
    return conflicts.unionByName(
        _find_conflicts_by_key(skewed.withColumn("lane", salt), (*DAY_KEY, "lane"))
    )


def _find_conflicts_by_key(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute `conflicting_days`, partitioning by `key` so that each key's readings are compared in one task."""
    location_aggs = named(
        readings="count(*)",
        different="count(DISTINCT struct(parameter, value, status))",
    )
    daily_aggs = named(
        readings_count="sum(readings)",
        repeated_readings="sum(readings - different)",
        locations="sort_array(collect_set(location))",
    )
    return (
        repartition_by_key(readings, *key)
        .groupBy(*key, "location")
        .agg(*location_aggs)
        .groupBy(*DAY_KEY)
        .agg(*daily_aggs)
        .filter("repeated_readings > 0 OR size(locations) > 1")
    )


def late_data_changes(history: DataFrame, late: DataFrame) -> DataFrame:
    """Return the daily rows that `late` readings would insert or update, and the columns that would change.

    The history is aggregated only for the affected dates.
    """
    # Safe to broadcast: at most one row per calendar day.
    affected_dates = broadcast(late.select("ts_date").distinct())
    existing = daily_wide(history.join(affected_dates, "ts_date", "semi"))
    merge_funcs = {
        "location": "least",
        **dict.fromkeys([*MEASURES, "any_bad"], "greatest"),
    }
    diff_sql = ", ".join(
        f"IF({merge_funcs[c]}({c}, old.{c}) <=> old.{c}, NULL, '{c}')"
        for c in sorted(merge_funcs)
    )
    change_exprs = named(
        change_type="IF(old IS NULL, 'inserted', 'updated')",
        changed_columns=f"IF(old IS NULL, array(), array_compact(array({diff_sql})))",
    )
    return (
        join_lookup(
            daily_wide(late),
            existing.select(*DAY_KEY, struct(*merge_funcs).alias("old")),
            DAY_KEY,
        )
        .select(*DAY_KEY, *change_exprs)
        .filter("change_type = 'inserted' OR size(changed_columns) > 0")
    )


def sensor_id_variants(clean: DataFrame) -> DataFrame:
    """Return IDs that differ from a more frequent one only in case or whitespace, splitting a sensor's history."""
    ids = (
        clean.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(*named(readings_count="count(*)"))
    )
    ids = enable_shuffle_reuse(
        ids.selectExpr("*", r"lower(regexp_replace(sensor_id, r'\s', '')) AS folded")
    ).filter("folded != ''")
    canonical_ids = ids.groupBy("folded").agg(
        *named(usual_id="min(struct(-readings_count, sensor_id)).sensor_id")
    )
    variants = join_lookup(ids, canonical_ids, ["folded"], "inner").filter(
        "sensor_id != usual_id"
    )
    return variants.select("sensor_id", "usual_id", "readings_count")


def logger_agreement(valid: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the site logger's latest finite values with the corresponding daily peaks, per channel.

    Uses medians so that logger error codes are not mistaken for a calibration fault.
    """
    logged = get_latest_deliveries(staged).select(
        *DAY_KEY, struct(*DELIVERED_COLUMNS).alias("logged")
    )
    diff_exprs = {
        m: f"logged.{m} - {m}" if m in DELIVERED_COLUMNS else "double(NULL)"
        for m in MEASURES
    }
    daily_diffs = (
        compute_daily_peaks(valid)
        .join(logged, list(DAY_KEY))
        .selectExpr("sensor_id", *alias_expressions(**diff_exprs))
    )
    return (
        unpivot_parameters(
            daily_diffs.repartition("sensor_id"), ["sensor_id"], gap="{m}"
        )
        .filter(is_finite("gap"))
        .groupBy(*CHANNEL_KEY)
        .agg(
            *named(
                shared_days="count(*)",
                median_difference="median(gap)",
                median_distance="median(abs(gap))",
            )
        )
    )
