"""Compare sensors across locations. Data may be skewed, as one location can hold a large share of the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least

from fleetgauge.functions.columns import named
from fleetgauge.operators.channels import unpivot_parameters
from fleetgauge.operators.daily import peak_columns
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.runs import location_stays
from fleetgauge.operators.skew import join_lookup
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import MEASURES

SITE_DAY_KEY = ("location", "ts_date")


def compute_site_peaks(valid_df: DataFrame) -> DataFrame:
    """Compute each sensor's peaks per location and day. A sensor that reports two locations counts at both."""
    return (
        valid_df.filter("location IS NOT NULL")
        .groupBy(*SITE_DAY_KEY, "sensor_id")
        .agg(*peak_columns())
    )


def location_month_rollup(valid_df: DataFrame) -> DataFrame:
    """Aggregate each parameter by location and month, by each alone, and overall; `grain` identifies the level.

    Readings are pre-aggregated per sensor, so far fewer rows are replicated for each grouping set.
    """
    sensor_aggs_df = valid_df.groupBy(
        "parameter", "location", "ts_month", "sensor_id"
    ).agg(
        *named(
            n="count(*)",
            total="sum(value)",
            low="min(value)",
            high="max(value)",
            bad="sum(is_bad)",
        )
    )
    grouping_sets = [
        ["parameter", *keys]
        for keys in (["location", "ts_month"], ["location"], ["ts_month"], [])
    ]
    agg_exprs = {
        "readings_count": "sum(n)",
        "sensors": "count(DISTINCT sensor_id)",
        "avg_value": "sum(total) / sum(n)",
        "min_value": "min(low)",
        "max_value": "max(high)",
        "pct_bad": "sum(bad) / sum(n)",
    }
    grain_expr = "array('location_month', 'location', 'month', 'all')[grouping_id()]"
    return (
        sensor_aggs_df.groupingSets(grouping_sets, "parameter", "location", "ts_month")
        .agg(*named(grain=grain_expr, **agg_exprs))
        .select("grain", "parameter", "location", "ts_month", *agg_exprs)
    )


def worst_sensors(daily_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` sensors by bad days per location and month. Each task shuffles only its local top N."""
    rank_expr = """row_number() OVER (
        PARTITION BY location, ts_month ORDER BY bad_days DESC, days_of_data, sensor_id) AS rank_no"""
    return (
        daily_df.filter("sensor_id IS NOT NULL AND location IS NOT NULL")
        .groupBy("location", "ts_month", "sensor_id")
        .agg(*named(bad_days="sum(any_bad)", days_of_data="count(*)"))
        .filter("bad_days > 0")
        .selectExpr(
            "location", "ts_month", rank_expr, "sensor_id", "bad_days", "days_of_data"
        )
        .filter(col("rank_no") <= top_n)
    )


def site_outages(
    daily_df: DataFrame,
    min_sensors: int = 3,
    min_silent_ratio: float = 0.5,
    retirement_days: int = 30,
) -> DataFrame:
    """Find days on which many of a location's sensors did not report, which suggests a site-wide outage.

    A sensor is expected at a location until it reports a different one; blank locations are forward-filled.
    After its last report it is expected for another `retirement_days`, capped at the fleet's latest date.
    Expected counts are a running sum of arrivals and departures, which avoids exploding each stay into daily rows.
    """
    forward_fill_expr = f"last(IF(location RLIKE r'\\S', location, NULL), true) OVER ({SENSOR_WINDOW}) AS location"
    filled_df = daily_df.filter("sensor_id IS NOT NULL").selectExpr(
        forward_fill_expr, "ts_date", "sensor_id"
    )
    located_df = enable_shuffle_reuse(filled_df.filter("location IS NOT NULL"))
    retirement_date = (
        least(
            col("last_seen") + retirement_days, daily_df.agg(F.max("ts_date")).scalar()
        )
        + 1
    )
    stays_df = location_stays(located_df).withColumn(
        "gone", coalesce("valid_to", retirement_date)
    )
    deltas_df = stays_df.selectExpr(
        "location", "stack(2, valid_from, 1, gone, -1)", "0"
    )
    daily_counts_df = (
        located_df.selectExpr(*SITE_DAY_KEY, "0 AS arrived", "1 AS reporting")
        .union(deltas_df)
        .groupBy(*SITE_DAY_KEY)
        .agg(*named(arrived="sum(arrived)", reporting="sum(reporting)"))
    )
    window = "OVER (PARTITION BY location ORDER BY ts_date)"
    return (
        daily_counts_df.selectExpr(
            "*",
            f"sum(arrived) {window} AS sensors",
            f"lead(ts_date) {window} - 1 AS until",
        )
        .filter(col("sensors") >= min_sensors)
        .selectExpr("*", "explode(sequence(ts_date, until)) AS day")
        .selectExpr(
            "location",
            "day AS ts_date",
            "sensors",
            "sensors - IF(day = ts_date, reporting, 0) AS silent",
        )
        .filter(expr("silent / sensors") >= min_silent_ratio)
    )


def peer_deviation(valid_df: DataFrame) -> DataFrame:
    """Compare each sensor's peak with the mean peak of the other sensors at the same location on the same day.

    The leave-one-out mean subtracts the sensor's own peak from the site total, which avoids a pairwise self-join.
    The largest-magnitude peaks are summed separately so that smaller ones are not lost to floating-point rounding.
    """
    peaks_df = enable_shuffle_reuse(compute_site_peaks(valid_df))
    max_abs_df = peaks_df.groupBy(*SITE_DAY_KEY).agg(
        *named(**{f"top_{m}": f"max(abs({m}))" for m in MEASURES})
    )
    agg_templates = {
        "count": "count({m})",
        "top": "max(abs({m}))",
        "tops": "sum(IF(abs({m}) = top_{m}, {m}, 0))",
        "rest": "sum(IF(abs({m}) < top_{m}, {m}, 0))",
    }
    agg_columns = named(
        **{
            f"{stat}_{m}": template.format(m=m)
            for m in MEASURES
            for stat, template in agg_templates.items()
        }
    )
    site_totals_df = (
        join_lookup(peaks_df, max_abs_df, SITE_DAY_KEY, "inner")
        .groupBy(*SITE_DAY_KEY)
        .agg(*agg_columns)
    )
    peer_sum_template = (
        "IF(abs({m}) = top_{m}, tops_{m} - {m} + rest_{m}, rest_{m} - {m} + tops_{m})"
    )
    peer_stats_df = unpivot_parameters(
        join_lookup(peaks_df, site_totals_df, SITE_DAY_KEY, "inner"),
        [*SITE_DAY_KEY, "sensor_id"],
        peak="{m}",
        peers="count_{m} - 1",
        peer_mean=f"try_divide({peer_sum_template}, count_{{m}} - 1)",
    )
    return peer_stats_df.filter("peak IS NOT NULL").selectExpr(
        *SITE_DAY_KEY,
        "parameter",
        "sensor_id",
        "peak",
        "peers",
        "peer_mean",
        "peak - peer_mean AS deviation",
    )
