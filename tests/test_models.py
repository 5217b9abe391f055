"""Model tests: holdout accuracy, data leakage checks, and comparisons with brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.models import estimates, neighbors, normality, regimes, risk
from fleetgauge.models.neighbors import find_nearest_neighbors
from fleetgauge.operators.cleaning import clean_readings, filter_valid_readings
from fleetgauge.operators.daily import compute_daily_peaks
from fleetgauge.plans import inputs, models
from fleetgauge.sources.tables import read_table
from tests.support import assert_rows, day, reading, table, make_valid_readings

CUTOFF = day(45)
AFTER_CUTOFF = f"replace(replace(date, '.', '-'), '/', '-') >= '{day(55)}'"


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(scores, is_positive):
    num_positive = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2)
        / num_positive
        / (len(scores) - num_positive)
    )


def make_original_and_altered(spark, data_dir, condition, **overrides):
    """Return cleaned readings both unmodified and with column overrides applied to rows matching the condition."""
    readings = read_table(spark, data_dir, "readings")
    altered_df = readings.withColumns(
        {
            name: F.expr(f"IF({condition}, {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    return clean_readings(readings), clean_readings(altered_df)


@pytest.fixture(scope="module")
def points(spark, medium_dir):
    readings = to_pandas(
        inputs.read_valid_readings(spark, medium_dir).select(
            "sensor_id", "parameter", "value"
        )
    )
    medians = readings.pivot_table("value", "sensor_id", "parameter", "median")
    return ((medians - medians.mean()) / medians.std()).fillna(0)


def test_bad_day_prediction_beats_base_rate(spark, medium_dir):
    days = to_pandas(models.predict_bad_day(spark, medium_dir)).dropna(
        subset="next_bad"
    )
    assert compute_roc_auc(days.risk, days.next_bad == 1) >= 0.72
    assert ((days.risk - days.next_bad) ** 2).mean() <= 0.9 * days.next_bad.var()


def test_risk_ignores_future_readings(spark, awkward_dir):
    versions = make_original_and_altered(
        spark, awkward_dir, AFTER_CUTOFF, value="value * 3", status="'Bad'"
    )
    before, after = (
        risk.predict_bad_day(readings, CUTOFF)
        .where(col("ts_date") < day(55))
        .drop("next_bad")
        .collect()
        for readings in versions
    )
    assert before and all(0 <= row.risk <= 1 for row in before)
    assert_rows(after, before)


def test_status_inference_separates_bad_and_good_readings(spark, medium_dir):
    labeled = to_pandas(models.infer_unknown_status(spark, medium_dir)).query(
        "status != 'UNKNOWN'"
    )
    assert labeled.ts_date.min() == models.TRAINING_CUTOFF
    assert compute_roc_auc(labeled.bad_probability, labeled.status == "BAD") >= 0.8
    assert labeled.bad_probability.mean() == pytest.approx(
        (labeled.status == "BAD").mean(), rel=0.3
    )


def test_status_inference_ignores_future_statuses(spark, awkward_dir):
    before, after = (
        risk.infer_unknown_status(filter_valid_readings(readings), CUTOFF)
        .drop("status")
        .distinct()
        .collect()
        for readings in make_original_and_altered(
            spark, awkward_dir, AFTER_CUTOFF, status="'Bad'"
        )
    )
    assert before and all(0 <= row.bad_probability <= 1 for row in before)
    assert_rows(after, before)


def test_forecast_beats_previous_peak_baseline(spark, medium_dir):
    days = to_pandas(models.forecast_temperature(spark, medium_dir))
    assert (days.forecast - days.actual).abs().mean() <= 0.96 * (
        days.previous - days.actual
    ).abs().mean()


def test_forecast_ignores_same_day_and_future_readings(spark, awkward_dir):
    before, after = (
        estimates.forecast_temperature(filter_valid_readings(readings), CUTOFF)
        .where(col("ts_date") <= day(55))
        .drop("actual")
        .collect()
        for readings in make_original_and_altered(
            spark, awkward_dir, f"{AFTER_CUTOFF} AND abs(value) < 50", value="-value"
        )
    )
    assert before and np.isfinite([row.forecast for row in before]).all()
    assert_rows(after, before)


def test_humidity_imputation_beats_sensor_mean_baseline(spark, medium_dir):
    days = to_pandas(models.impute_humidity(spark, medium_dir)).dropna(subset="actual")
    sensor_mean = days.groupby("sensor_id").actual.transform("mean")
    assert {date.day % 5 for date in days.ts_date} == {0}
    assert (days.estimate - days.actual).abs().mean() <= 0.5 * (
        sensor_mean - days.actual
    ).abs().mean()


def test_imputation_ignores_held_out_humidity(spark, awkward_dir):
    is_holdout = "lower(trim(parameter)) = 'humidity' AND right(date, 1) IN ('0', '5') AND value BETWEEN 0 AND 100"
    before, after = (
        estimates.impute_humidity(
            filter_valid_readings(readings), models.HOLDOUT_CONDITION
        )
        .drop("actual")
        .collect()
        for readings in make_original_and_altered(
            spark, awkward_dir, is_holdout, value="100 - value"
        )
    )
    assert before and all(0 <= row.estimate <= 100 for row in before)
    assert_rows(after, before)


def test_anomaly_scores_rank_bad_days_higher(spark, medium_dir):
    days = to_pandas(models.anomalous_days(spark, medium_dir))
    assert compute_roc_auc(days.score, days.any_bad == 1) >= 0.7


def test_anomaly_scores_are_finite_and_ignore_statuses(spark, awkward_dir):
    before, after = (
        normality.score_daily_anomalies(compute_daily_peaks(readings))
        .drop("any_bad")
        .collect()
        for readings in make_original_and_altered(
            spark, awkward_dir, "true", status="'Bad'"
        )
    )
    assert before and all(0 <= row.score < np.inf for row in before)
    assert_rows(after, before)


def assert_true_neighbors(actual, points):
    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    actual = to_pandas(actual).sort_values(["sensor_id", "rank_no"])
    pair_indices = points.index.get_indexer(actual.sensor_id), points.index.get_indexer(
        actual.neighbor_id
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[:, 1:6].ravel(), atol=1e-9
    )
    np.testing.assert_allclose(actual.distance, distances[pair_indices], atol=1e-9)
    assert (actual.sensor_id != actual.neighbor_id).all() and not actual.duplicated(
        ["sensor_id", "neighbor_id"]
    ).any()


def test_similar_sensors_match_brute_force_nearest_neighbors(spark, medium_dir, points):
    assert_true_neighbors(models.similar_sensors(spark, medium_dir), points)


@pytest.mark.parametrize(
    ("size", "cell_size", "max_depth"),
    [(3, 512, 15), (30, 2, 15), (900, 20, 15), (900, 20, 2), (2400, 2400, 15)],
)
def test_neighbors_are_exact_across_kd_tree_layouts_with_duplicate_points(
    spark, monkeypatch, size, cell_size, max_depth
):
    monkeypatch.setattr(neighbors, "_MAX_DEPTH", max_depth)
    coordinates = np.random.default_rng(0).standard_t(2, (size, 4)).round(1)
    coordinates[::3] = 0
    points = pd.DataFrame(coordinates, index=[f"s{i:04}" for i in range(size)])
    df = table(
        spark,
        zip(points.index, coordinates.tolist(), strict=True),
        "sensor_id string, point array<double>",
    )
    assert_true_neighbors(find_nearest_neighbors(df, 5, cell_size), points)
    tree, num_shards = neighbors._build_kd_tree(df, cell_size)
    assert size / 2**tree.depth / num_shards <= cell_size


def test_clusters_are_compact_and_converged(spark, medium_dir, points):
    sensors = (
        to_pandas(models.cluster_sensors(spark, medium_dir))
        .set_index("sensor_id")
        .loc[points.index]
    )
    centroids = points.groupby(sensors.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        sensors.distance,
        distances[np.arange(len(points)), sensors.cluster_no],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == sensors.cluster_no).mean() >= 0.98
    assert (sensors.distance**2).sum() <= 0.6 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_detects_known_regimes_in_synthetic_data(spark):
    rng = np.random.default_rng(0)
    levels = {
        "idle": (2.0, 20.0, 4.0),
        "loaded": (3.0, 24.0, 8.0),
        "worn": (6.0, 34.0, 9.0),
    }
    daily_regimes = ["idle"] * 20 + ["loaded"] * 25 + ["worn"] * 10 + ["idle"] * 5
    rows = [
        reading(
            f"s{scale}",
            day_no,
            parameter=parameter,
            value=scale * level * rng.normal(1, 0.02),
        )
        for scale in range(1, 9)
        for day_no, regime in enumerate(daily_regimes)
        for parameter, level in zip(
            ("Vibration", "Noise", "Current"), levels[regime], strict=True
        )
        if (scale, parameter) != (8, "Noise")
    ]
    segments = regimes.detect_operating_regimes(
        make_valid_readings(spark, [*rows, reading("blind", parameter="Humidity")])
    ).collect()
    expected = [
        (1, "idle", day(0), 20),
        (2, "loaded", day(20), 25),
        (3, "worn", day(45), 10),
        (4, "idle", day(55), 5),
    ]
    actual = [
        (*row[:4], row.days_of_data) for row in segments if row.sensor_id != "blind"
    ]
    assert_rows(
        actual,
        [(f"s{scale}", *segment) for scale in range(1, 9) for segment in expected],
    )
    assert [
        (row.regime, row.confidence) for row in segments if row.sensor_id == "blind"
    ] == [("unknown", None)]


def test_daily_median_is_robust_to_outliers(spark):
    values = [5.0] * 21 + [float(spike) for spike in range(100, 120)]
    rows = [reading(on=day_no, value=value) for day_no in range(20) for value in values]
    assert_rows(
        normality.compute_daily_medians(
            make_valid_readings(spark, rows).repartition(4)
        ).select("noise"),
        [(5.0,)] * 20,
    )
