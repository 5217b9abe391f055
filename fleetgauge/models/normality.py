"""Per-sensor baselines and daily anomaly scores. Scoring is unsupervised and never uses the status."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.functions.numbers import clamp, is_finite
from fleetgauge.schema import DAY_KEY, MEASURES
from fleetgauge.sources.scratch import materialize

# The measures that rise as a machine wears.
WEAR_MEASURES = ("vibration", "noise", "current")
# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_STD = 1.4826


def compute_daily_medians(
    valid: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return `any_bad` and the approximate median of each measure per sensor and day.

    Peaks are unsuitable for high-volume sensors, which record a spike almost every day. The median comes
    from a quantile sketch that merges across tasks and has a rank error of at most 0.1%.
    """
    medians = {
        m: f"percentile_approx(value, 0.5, 1000) FILTER (WHERE parameter = '{m.title()}')"
        for m in measures
    }
    return valid.groupBy(*DAY_KEY).agg(*named(any_bad="max(is_bad)", **medians))


def with_robust_scores(
    daily: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add each sensor's median (`center_`) and scaled MAD (`spread_`), and each day's robust z-score (`z_`).

    Medians are robust to spikes and error codes. The spread has a lower bound to handle near-constant channels.
    """
    sensor_window = "OVER (PARTITION BY sensor_id)"
    finite = {m: f"IF({is_finite(m)}, {m}, NULL)" for m in measures}
    centers = {f"center_{m}": f"median({finite[m]}) {sensor_window}" for m in measures}
    spreads = {
        f"spread_{m}": f"greatest({_MAD_TO_STD}D * median(abs({finite[m]} - center_{m})) {sensor_window}, "
        f"abs(center_{m}) / 500 + 0.01D)"
        for m in measures
    }
    z_scores = {f"z_{m}": f"({m} - center_{m}) / spread_{m}" for m in measures}
    for columns in (centers, spreads, z_scores):
        daily = daily.selectExpr("*", *alias_expressions(**columns))
    return daily


def score_daily_anomalies(daily: DataFrame) -> DataFrame:
    """Score each day by its Mahalanobis distance from the sensor's baseline, excluding null sensor IDs.

    The covariance is estimated over the whole fleet, so an unusual combination of individually normal values
    also scores high. A null measure is treated as normal, and NaN as extreme.
    """
    scored = with_robust_scores(daily.filter("sensor_id IS NOT NULL"))
    clamped_scores = alias_expressions(
        **{m: clamp(f"z_{m}", -10, 10) for m in MEASURES}
    )
    scored = materialize(scored.selectExpr(*DAY_KEY, "any_bad", *clamped_scores))

    winsorized = scored.selectExpr(
        *alias_expressions(**{m: clamp(m, -3, 3) for m in MEASURES})
    )
    moments = winsorized.selectExpr(
        *(f"zeroifnull(avg({a} * {b}))" for a in MEASURES for b in MEASURES)
    ).first()
    # Shrinkage towards the identity keeps the matrix invertible, even with very few days.
    covariance = 0.9 * np.reshape(moments, (len(MEASURES), -1)) + 0.1 * np.eye(
        len(MEASURES)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    axes = [
        " + ".join(
            f"{weight!r}D * {m}" for weight, m in zip(row, MEASURES, strict=True)
        )
        for row in whitening
    ]
    return scored.selectExpr(
        *DAY_KEY,
        "any_bad",
        f"sqrt({' + '.join(f'pow({axis}, 2)' for axis in axes)}) AS score",
    )
