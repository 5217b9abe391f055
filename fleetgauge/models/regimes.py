"""Operating regimes: a Gaussian hidden Markov model of the wear measures, fitted with Baum-Welch.

Each sensor's time series is stored in one row. Tasks compute the expected counts for their own sensors and
Spark sums them. See Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetgauge.functions.columns import alias_expressions, sql_string_literals, named
from fleetgauge.functions.numbers import clamp
from fleetgauge.functions.series import SeriesBatch, to_list_array, to_struct_array
from fleetgauge.models.normality import (
    WEAR_MEASURES,
    compute_daily_medians,
    with_robust_scores,
)
from fleetgauge.operators.runs import collapse_runs
from fleetgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

# Initial means of each regime's vibration, noise and current, as z-scores against the sensor's baseline.
REGIMES = {
    "idle": (-1.0, -1.0, -1.0),
    "loaded": (0.0, 0.0, 0.5),
    "worn": (2.0, 2.0, 1.0),
}
_SCORE_COLUMNS = [f"z_{measure}" for measure in WEAR_MEASURES]
_MIN_VARIANCE = 0.05


class RegimeModel(NamedTuple):
    """HMM parameters per regime: initial and transition probabilities, and emission means and variances."""

    start: np.ndarray
    transition: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


def detect_operating_regimes(
    valid: DataFrame, max_iterations: int = 30, tolerance: float = 0.02
) -> DataFrame:
    """Segment each sensor's history into runs of one regime: idle, loaded or worn.

    `confidence` is the regime's mean posterior probability over the run. `bad_days` and the mean values aid
    interpretation; the model never uses the status. A run with no vibration, noise or current data is `unknown`.
    """
    daily = with_robust_scores(
        compute_daily_medians(valid, WEAR_MEASURES), WEAR_MEASURES
    )
    clamped_scores = alias_expressions(
        **{
            score: f"nvl2({score}, {clamp(score, -4, 4)}, NULL)"
            for score in _SCORE_COLUMNS
        }
    )
    day_struct = (
        f"struct(ts_date, any_bad, {', '.join([*WEAR_MEASURES, *clamped_scores])})"
    )
    histories = materialize(
        daily.groupBy("sensor_id").agg(
            *named(days=f"sort_array(collect_list({day_struct}))")
        )
    )
    score_columns = [f"days.{score}" for score in _SCORE_COLUMNS]
    model = fit_regime_model(
        histories.select(*score_columns), max_iterations, tolerance
    )

    @arrow_udf("array<struct<state: bigint, probability: double>>")
    def decode(*columns: pa.Array) -> pa.Array:
        batch, observed = _build_observation_matrix(columns)
        posterior, _ = _forward_backward(model, batch, observed)
        return to_list_array(
            to_struct_array(
                state=posterior.argmax(axis=1), probability=posterior.max(axis=1)
            ),
            batch.lengths,
        )

    decoded = (
        histories.withColumn("states", decode(*score_columns))
        .selectExpr("sensor_id", "inline(arrays_zip(days, states))")
        .selectExpr("sensor_id", "days.*", "states.*")
    )
    confidence = (
        f"IF(count(coalesce({', '.join(WEAR_MEASURES)})) > 0, avg(probability), NULL)"
    )
    run_aggs = {"confidence": confidence, "bad_days": "sum(any_bad)"}
    run_aggs |= {f"avg_{measure}": f"avg({measure})" for measure in WEAR_MEASURES}
    return collapse_runs(decoded, ["sensor_id"], "state", **run_aggs).selectExpr(
        "sensor_id",
        "run_no AS stretch_no",
        f"nvl2(confidence, array({sql_string_literals(REGIMES)})[state], 'unknown') AS regime",
        "start_date",
        "end_date",
        "days_of_data",
        *run_aggs,
    )


def fit_regime_model(
    scores: DataFrame, max_iterations: int, tolerance: float
) -> RegimeModel:
    """Fit the HMM to rows with one score array per measure, until the means change by less than `tolerance`."""
    num_states = len(REGIMES)
    prior_mean = np.array(list(REGIMES.values()))
    initial_transition = _normalize_rows(np.eye(num_states) + 0.05)
    model = RegimeModel(
        np.ones(num_states) / num_states,
        initial_transition,
        prior_mean,
        np.ones_like(prior_mean),
    )
    for _ in range(max_iterations):
        counts = _expected_counts(scores, model)
        if not counts.size:
            break
        start_counts, transition_counts, moments = np.split(
            counts.reshape(num_states, -1), [1, 1 + num_states], axis=1
        )
        weights, sums, sum_squares = np.split(moments, 3, axis=1)
        # One pseudo-observation at the prior mean keeps a regime with no assigned days well defined.
        mean = (sums + prior_mean) / (weights + 1)
        variance = np.maximum(
            (sum_squares + prior_mean**2 + 1) / (weights + 1) - mean**2, _MIN_VARIANCE
        )
        converged = np.abs(mean - model.mean).max() < tolerance
        model = RegimeModel(
            _normalize_rows(start_counts.T + 1)[0],
            _normalize_rows(transition_counts + 1),
            mean,
            variance,
        )
        if converged:
            break
    else:
        log.warning("The regimes had not settled after %d iterations", max_iterations)
    return model


def _expected_counts(scores: DataFrame, model: RegimeModel) -> np.ndarray:
    """Run the E-step and return the sufficient statistics as a flat array.

    Each regime contributes its start count, transition counts, and the scores' weights, sums and sums of squares.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in batches:
            batch, observed = _build_observation_matrix(record_batch.columns)
            posterior, transition_counts = _forward_backward(model, batch, observed)
            powers = np.hstack(
                [
                    ~np.isnan(observed),
                    np.nan_to_num(observed),
                    np.nan_to_num(observed) ** 2,
                ]
            )
            counts = np.column_stack(
                [
                    posterior[batch.starts].sum(axis=0),
                    transition_counts,
                    posterior.T @ powers,
                ]
            ).ravel()
            yield pa.record_batch({"place": np.arange(len(counts)), "count": counts})

    totals = (
        scores.mapInArrow(compute_partial_counts, "place bigint, count double")
        .groupBy("place")
        .sum("count")
    )
    return np.array([total for _, total in sorted(totals.collect())])


def _build_observation_matrix(
    columns: list[pa.Array],
) -> tuple[SeriesBatch, np.ndarray]:
    """Return the first column's batch and a matrix with one row of scores per day. Missing scores are NaN."""
    batches = [SeriesBatch(column) for column in columns]
    return batches[0], np.column_stack([batch.values for batch in batches])


def _forward_backward(
    model: RegimeModel, batch: SeriesBatch, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior regime probabilities and the expected transition counts."""
    deviance = np.nansum(
        (observed[:, None] - model.mean) ** 2 / model.variance + np.log(model.variance),
        axis=2,
    )
    likelihood = np.exp((deviance.min(axis=1, keepdims=True) - deviance) / 2)
    first_step, *later_steps = (idx for _, idx in batch.steps())

    forward = np.empty_like(likelihood)
    forward[first_step] = _normalize_rows(model.start * likelihood[first_step])
    for idx in later_steps:
        forward[idx] = _normalize_rows(
            forward[idx - 1] @ model.transition * likelihood[idx]
        )

    backward = np.ones_like(likelihood)
    transition_weights = np.zeros_like(model.transition)
    for idx in reversed(later_steps):
        weighted_backward = likelihood[idx] * backward[idx]
        prev_backward = weighted_backward @ model.transition.T
        transition_weights += (
            forward[idx - 1]
            / (forward[idx - 1] * prev_backward).sum(axis=1, keepdims=True)
        ).T @ weighted_backward
        backward[idx - 1] = _normalize_rows(prev_backward)
    return _normalize_rows(forward * backward), transition_weights * model.transition


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
