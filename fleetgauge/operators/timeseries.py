"""Per-channel time series operators: latest values, gap filling, rolling statistics, drift and correlation."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, trunc

from fleetgauge.functions.columns import named
from fleetgauge.operators.channels import unpivot_parameters
from fleetgauge.operators.cleaning import nullify_invalid_values
from fleetgauge.operators.daily import compute_daily_peaks, parameter_bit, peak_of
from fleetgauge.operators.reuse import enable_shuffle_reuse
from fleetgauge.operators.skew import repartition_by_key
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import CHANNEL_KEY, DAY_KEY, MEASURES, PARAMETERS

_CHANNEL_WINDOW = "PARTITION BY sensor_id, parameter ORDER BY ts_date"
_SENSOR_MONTH_KEY = ("sensor_id", "ts_month")


def latest_values(valid_df: DataFrame) -> DataFrame:
    """Return each channel's latest peak, its age relative to the fleet's latest date, and the latest GOOD peak."""
    daily_aggs = {"bad_bits": f"bit_or({parameter_bit()} * is_bad)"}
    for parameter, measure in zip(PARAMETERS, MEASURES, strict=True):
        daily_aggs[measure] = peak_of(parameter)
        daily_aggs[f"good_{measure}"] = (
            f"max(value) FILTER (WHERE parameter = '{parameter}' AND status = 'GOOD')"
        )
    daily_df = (
        valid_df.groupBy(*DAY_KEY).agg(*named(**daily_aggs)).repartition("sensor_id")
    )
    peaks_df = unpivot_parameters(
        daily_df, [*DAY_KEY, "bad_bits"], peak="{m}", good_peak="good_{m}"
    ).filter("peak IS NOT NULL")
    latest_aggs = named(
        last_date="max(ts_date)",
        last_peak="max_by(peak, ts_date)",
        last_is_bad=f"int(max_by(bad_bits, ts_date) & {parameter_bit()} != 0)",
        last_good_date="max(ts_date) FILTER (WHERE good_peak IS NOT NULL)",
        last_good_peak="max_by(good_peak, ts_date) FILTER (WHERE good_peak IS NOT NULL)",
    )
    channels_df = enable_shuffle_reuse(peaks_df.groupBy(*CHANNEL_KEY).agg(*latest_aggs))
    age_days = datediff(
        channels_df.agg(F.max("last_date")).scalar(), "last_date"
    ).alias("age_days")
    return channels_df.select(
        *CHANNEL_KEY,
        "last_date",
        "last_peak",
        "last_is_bad",
        age_days,
        "last_good_date",
        "last_good_peak",
    )


def calendar_fill(peaks_df: DataFrame) -> DataFrame:
    """Resample each channel daily from its first to its last peak, with forward fill and linear interpolation."""
    lead_cols = named(
        span=f"coalesce(datediff(lead(ts_date) OVER ({_CHANNEL_WINDOW}), ts_date), 1)",
        rise=f"lead(peak) OVER ({_CHANNEL_WINDOW}) - peak",
    )
    return (
        peaks_df.select("*", *lead_cols)
        .selectExpr("*", "explode(sequence(0, span - 1)) AS days_since")
        .selectExpr(
            *CHANNEL_KEY,
            "ts_date + days_since AS ts_date",
            "IF(days_since = 0, peak, NULL) AS peak",
            "peak AS carried",
            "days_since",
            "IF(days_since = 0, peak, peak + rise * (days_since / span)) AS interpolated",
        )
    )


def calendar_rolling_means(valid_df: DataFrame) -> DataFrame:
    """Compute rolling means of each channel's peaks over 7 and 30 calendar days. Gaps do not extend the windows."""
    window_7d, window_30d = (
        f"OVER ({SENSOR_WINDOW} RANGE {days - 1} PRECEDING)" for days in (7, 30)
    )
    rolling_exprs = {
        "peak": "{m}",
        "days_7": f"count({{m}}) {window_7d}",
        "mean_7": f"avg({{m}}) {window_7d}",
        "days_30": f"count({{m}}) {window_30d}",
        "mean_30": f"avg({{m}}) {window_30d}",
        "max_30": f"max({{m}}) {window_30d}",
    }
    channels_df = unpivot_parameters(
        compute_daily_peaks(valid_df), DAY_KEY, **rolling_exprs
    )
    return channels_df.filter("peak IS NOT NULL").select(
        *CHANNEL_KEY, "ts_date", *rolling_exprs
    )


def month_to_date_stats(valid_df: DataFrame) -> DataFrame:
    """Compute month-to-date and lifetime statistics as of each day, without leaking future readings.

    Readings are shuffled once, by sensor and month. Each month needs only two running totals from prior months.
    """
    readings_df = valid_df.withColumn("ts_month", trunc("ts_date", "month"))
    daily_df = (
        repartition_by_key(readings_df, *_SENSOR_MONTH_KEY)
        .groupBy(*_SENSOR_MONTH_KEY, "parameter", "ts_date")
        .agg(
            *named(
                n="count(*)",
                mean="avg(value)",
                spread="var_pop(value)",
                low="min(value)",
                high="max(value)",
                bad="sum(is_bad)",
            )
        )
    )
    prior_window = "OVER (PARTITION BY sensor_id ORDER BY ts_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_totals_df = (
        readings_df.groupBy(*_SENSOR_MONTH_KEY)
        .agg(*named(n="count(*)", bad="sum(is_bad)"))
        .select(
            *_SENSOR_MONTH_KEY,
            *named(
                earlier_n=f"sum(n) {prior_window}",
                earlier_bad=f"sum(bad) {prior_window}",
            ),
        )
    )
    sensor_mtd_window = "OVER (PARTITION BY sensor_id, ts_month ORDER BY ts_date)"
    lifetime_cols = named(
        readings_to_date="zeroifnull(earlier_n) + n_so_far",
        bad_to_date="zeroifnull(earlier_bad) + bad_so_far",
    )
    mtd_window = "OVER (PARTITION BY sensor_id, ts_month, parameter ORDER BY ts_date ROWS UNBOUNDED PRECEDING)"
    # Center the sums on the month's first daily mean to avoid catastrophic cancellation in the variance.
    first_mean = f"first(mean) {mtd_window}"
    sum_of_squares = f"sum(n * (spread + shift * shift)) {mtd_window} - pow(sum(n * shift) {mtd_window}, 2) / sum(n) {mtd_window}"
    mtd_exprs = dict(
        mtd_count=f"sum(n) {mtd_window}",
        mtd_avg=f"sum(n * mean) {mtd_window} / sum(n) {mtd_window}",
        mtd_std=f"sqrt(try_divide(greatest({sum_of_squares}, 0), sum(n) {mtd_window} - 1))",
        mtd_min=f"min(low) {mtd_window}",
        mtd_max=f"max(high) {mtd_window}",
        mtd_pct_bad=f"sum(bad) {mtd_window} / sum(n) {mtd_window}",
    )
    return (
        daily_df.select(
            "*",
            *named(
                n_so_far=f"sum(n) {sensor_mtd_window}",
                bad_so_far=f"sum(bad) {sensor_mtd_window}",
            ),
        )
        .withColumn("shift", expr(f"mean - {first_mean}"))
        .select(
            *_SENSOR_MONTH_KEY,
            "parameter",
            "ts_date",
            *named(**mtd_exprs),
            "n_so_far",
            "bad_so_far",
        )
        .join(prior_totals_df, list(_SENSOR_MONTH_KEY), "left")
        .select(*CHANNEL_KEY, "ts_date", *mtd_exprs, *lifetime_cols)
    )


def drift_trends(peaks_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least squares linear regression of each channel's peaks on calendar day."""
    regression_aggs = named(
        days_of_data="count(*)",
        first_date="min(ts_date)",
        slope_per_day="IF(min(peak) = max(peak), 0D, regr_slope(peak, day))",
        start_level="avg(peak) - slope_per_day * (avg(day) - min(day))",
        r_squared="""IF(min(peak) = max(peak), NULL,
            least(slope_per_day * try_divide(regr_sxy(peak, day), regr_syy(peak, day)), 1))""",
    )
    by_channel = peaks_df.withColumn("day", expr("double(unix_date(ts_date))")).groupBy(
        *CHANNEL_KEY
    )
    return by_channel.agg(*regression_aggs).filter(col("days_of_data") >= min_days)


def parameter_correlation(valid_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute pairwise Pearson correlations of each sensor's eight parameters, using days with both values."""
    pairs = list(combinations(PARAMETERS, 2))
    stack_args = ", ".join(
        f"{i}, {a.lower()}, {b.lower()}" for i, (a, b) in enumerate(pairs)
    )
    pair_names = lit([list(pair) for pair in pairs])[col("pair_no")]
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    correlation = f"IF({has_variance}, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"
    return (
        compute_daily_peaks(valid_df)
        .repartition("sensor_id")
        .selectExpr(
            "sensor_id", f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("sensor_id", "pair_no")
        .agg(*named(shared_days="count(*)", correlation=correlation))
        .filter(col("shared_days") >= min_days)
        .withColumns({"parameter_a": pair_names[0], "parameter_b": pair_names[1]})
        .select("sensor_id", "parameter_a", "parameter_b", "shared_days", "correlation")
    )


def parameter_coverage(clean_df: DataFrame) -> DataFrame:
    """Compute the fraction of a sensor's reporting days with a valid reading, per channel and month."""
    monthly_df = (
        compute_daily_peaks(nullify_invalid_values(clean_df))
        .repartition("sensor_id")
        .groupBy("sensor_id", trunc("ts_date", "month").alias("ts_month"))
        .agg(
            *named(
                reporting_days="count(*)",
                **{measure: f"count({measure})" for measure in MEASURES},
            )
        )
    )
    channels_df = unpivot_parameters(
        monthly_df,
        ["sensor_id", "ts_month", "reporting_days"],
        covered_days="{m}",
        ever_covered="max({m} > 0) OVER (PARTITION BY sensor_id)",
    )
    return channels_df.filter("ever_covered").selectExpr(
        *CHANNEL_KEY,
        "ts_month",
        "reporting_days",
        "covered_days",
        "covered_days / reporting_days AS coverage",
    )
