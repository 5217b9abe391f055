"""Predict the probability that a day or a reading is bad. Both models train only on data before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.functions.numbers import clamp
from fleetgauge.models.linear import fit_linear
from fleetgauge.models.normality import (
    WEAR_MEASURES,
    compute_daily_medians,
    with_robust_scores,
)
from fleetgauge.operators.cleaning import nullify_invalid_values
from fleetgauge.operators.daily import peak_columns
from fleetgauge.operators.skew import join_lookup
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import DAY_KEY, MEASURES, PARAMETERS
from fleetgauge.sources.scratch import materialize


def predict_bad_day(clean: DataFrame, cutoff: date) -> DataFrame:
    """Predict the `risk` that a sensor's next reporting day is bad, for each day on or after the cutoff.

    Uses logistic regression on recent faults and on wear measures relative to the sensor's own history.
    All features are backward-looking. `next_bad` is the actual outcome, if known. Null sensor IDs are excluded.
    """
    daily_aggs = named(
        any_bad="max(is_bad)", bad_share="avg(is_bad)", readings="count(*)"
    )
    wear_peaks = peak_columns([measure.title() for measure in WEAR_MEASURES])
    daily = (
        nullify_invalid_values(clean.filter("sensor_id IS NOT NULL"))
        .groupBy(*DAY_KEY)
        .agg(*daily_aggs, *wear_peaks)
    )

    def rolling_window(num_rows: int) -> str:
        return f"OVER ({SENSOR_WINDOW} ROWS {num_rows - 1} PRECEDING)"

    expanding_window = f"OVER ({SENSOR_WINDOW} ROWS UNBOUNDED PRECEDING)"
    features = {
        "bad_today": "any_bad",
        "bad_readings_lately": f"sqrt(avg(bad_share) {rolling_window(3)})",
        "bad_days_lately": f"avg(any_bad) {rolling_window(10)}",
        "bad_odds_ever": f"ln((sum(any_bad) {expanding_window} + 1) / (sum(1 - any_bad) {expanding_window} + 7))",
        "volume": f"ln(avg(readings) {rolling_window(10)})",
    }
    for m in WEAR_MEASURES:
        # The log transform makes machines of different sizes comparable and keeps spikes from dominating the mean.
        features[f"{m}_today"] = clamp(
            f"ln({m}) - avg(ln({m})) {expanding_window}", -0.7, 0.7
        )
        features[f"{m}_lately"] = clamp(
            f"avg(ln({m})) {rolling_window(3)} - avg(ln({m})) {expanding_window}",
            -0.7,
            0.7,
        )
    label_exprs = alias_expressions(
        next_bad=f"lead(any_bad) OVER ({SENSOR_WINDOW})",
        next_date=f"lead(ts_date) OVER ({SENSOR_WINDOW})",
    )
    dataset = materialize(
        daily.selectExpr(*DAY_KEY, *label_exprs, *alias_expressions(**features))
    )

    model = fit_linear(
        dataset.filter(f"next_date < DATE '{cutoff}'"),
        list(features),
        "next_bad",
        logistic=True,
    )
    return dataset.filter(f"ts_date >= DATE '{cutoff}'").selectExpr(
        *DAY_KEY, "next_bad", f"{model.prediction()} AS risk"
    )


def infer_unknown_status(valid: DataFrame, cutoff: date) -> DataFrame:
    """Predict `bad_probability` for each distinct reading that is UNKNOWN or dated on or after the cutoff.

    Uses logistic regression on the value's deviation from its channel's baseline and the machine's wear
    that day. Both are coarsely binned, so any number of readings aggregates to a few thousand weighted
    training examples in one pass.
    """
    daily = with_robust_scores(compute_daily_medians(valid))
    wear = f"({' + '.join(clamp(f'z_{m}', -2, 5) for m in WEAR_MEASURES)}) / {len(WEAR_MEASURES)}"
    centered_window = f"OVER ({SENSOR_WINDOW} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    baseline_columns = [
        f"{stat}_{m}" for stat in ("center", "spread") for m in MEASURES
    ]
    lookup = materialize(
        daily.selectExpr(
            *DAY_KEY,
            *baseline_columns,
            f"rint(({wear} + avg({wear}) {centered_window}) * 4) / 8 AS wear",
        )
    )

    z_score_cases = " ".join(
        f"WHEN '{p}' THEN (value - center_{p.lower()}) / spread_{p.lower()}"
        for p in PARAMETERS
    )
    binned_deviation = f"rint(asinh({clamp(f'CASE parameter {z_score_cases} END', -30, 30)}) * 4) / 4 AS departure"
    features = {
        "wear": "wear",
        "heavy_wear": "greatest(wear - 1.5D, 0)",
        "above": "greatest(departure, 0)",
        "below": "greatest(-departure, 0)",
        "far_above": "greatest(departure - 2, 0)",
        "far_below": "greatest(-departure - 2, 0)",
        "far_off_when_worn": "greatest(abs(departure) - 2, 0) * wear",
    }

    def with_binned_features(readings: DataFrame) -> DataFrame:
        # Force a sort-merge join: the lookup compresses so well that Spark would underestimate and broadcast it.
        joined = join_lookup(readings, lookup.hint("merge"), DAY_KEY, "inner")
        return joined.selectExpr(*readings.columns, "wear", binned_deviation)

    train_filter = f"status != 'UNKNOWN' AND ts_date < DATE '{cutoff}'"
    bins = with_binned_features(valid.filter(train_filter)).groupBy("wear", "departure")
    examples = bins.agg(*named(bad_share="avg(is_bad)", readings="count(*)"))
    examples = materialize(
        examples.selectExpr("bad_share", "readings", *alias_expressions(**features))
    )
    model = fit_linear(
        examples, list(features), "bad_share", logistic=True, weight="readings"
    )

    key = [*DAY_KEY, "parameter", "value", "status"]
    to_score = with_binned_features(
        valid.filter(f"NOT ({train_filter})").select(*key).distinct()
    )
    return to_score.selectExpr(*key, *alias_expressions(**features)).selectExpr(
        *key, f"{model.prediction()} AS bad_probability"
    )
