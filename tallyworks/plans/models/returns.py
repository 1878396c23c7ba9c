"""Repeat purchase forecasting per customer.

Each customer has a daily purchase probability and a probability of churning after each visit.
Both are beta-distributed across customers (a discrete-time variant of the model of Fader, Hardie
and Lee, 2005). Daily probabilities are comparable across training periods of any length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable
from tallyworks.plans.models.timeline import with_age
from tallyworks.workspace import materialize

# Sufficient statistics per customer: number of purchase days, and days since the first and last.
FEATURE_COLUMNS = ["visits", "first_age", "last_age"]

# Initial log shape parameters of the two beta distributions, and the pattern search directions.
_INITIAL_LOG_SHAPES = np.array([0.0, 2.0, 0.0, 2.0])
_SEARCH_DIRECTIONS = np.array([*np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])
_MAX_LOG_SHAPE = 8


def forecast_returns(
    purchases: DataFrame, horizon_days: int = 14, held_out_days: int = 14
) -> DataFrame:
    """Predict each training customer's ``probability`` of purchasing within ``horizon_days``.

    ``came_back`` is the actual outcome in the holdout period. The model is fitted to all customers,
    grouped by ``FEATURE_COLUMNS``, so the collected data is bounded by the number of training days
    rather than customers. A single training day has no repeat purchase signal and yields 0.5 for
    every customer.
    """
    age = F.col("age")
    training_age = F.when(age >= 0, age)
    customers = materialize(
        with_age(purchases, held_out_days, "customer_id")
        .select("customer_id", "txn_date", age)
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.max(F.when(age >= 0, F.col("txn_date"))).alias("last_day"),
            F.bool_or(age.between(-horizon_days, -1)).alias("came_back"),
            F.count(training_age).alias("visits"),
            F.max(training_age).alias("first_age"),
            F.min(training_age).alias("last_age"),
        )
        .filter("visits > 0")
    )
    feature_counts = customers.groupBy(*FEATURE_COLUMNS).count().toArrow()
    feature_counts = feature_counts.sort_by(
        [(name, "ascending") for name in FEATURE_COLUMNS]
    )
    predictions = feature_counts.append_column(
        "probability", [_predict_return_probabilities(feature_counts, horizon_days)]
    )
    prediction_lookup = LookupTable(
        purchases.sparkSession.createDataFrame(predictions), stored=True
    )
    return prediction_lookup.join(customers, FEATURE_COLUMNS).select(
        "customer_id", "last_day", "came_back", "probability"
    )


def _predict_return_probabilities(
    feature_counts: pa.Table, horizon_days: int
) -> np.ndarray:
    """Fit the four shape parameters by maximum likelihood and score each feature combination."""
    visits, first_age, last_age, customer_counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    if not first_age.any():
        return np.full(len(visits), 0.5)

    def active_log_likelihood(log_shapes: np.ndarray, days: np.ndarray) -> np.ndarray:
        return _sequence_log_probability(
            log_shapes[:2], visits - 1, days
        ) + _sequence_log_probability(log_shapes[2:], 0, visits)

    def log_likelihood(log_shapes: np.ndarray) -> np.ndarray:
        visits_log_prob = _sequence_log_probability(
            log_shapes[:2], visits - 1, first_age - last_age
        )
        churned_log_likelihood = visits_log_prob + _sequence_log_probability(
            log_shapes[2:], 1, visits
        )
        return np.logaddexp(
            active_log_likelihood(log_shapes, first_age), churned_log_likelihood
        )

    log_shapes = _maximise_likelihood(
        lambda candidate: np.average(log_likelihood(candidate), weights=customer_counts)
    )
    p_active, p_active_no_purchase = (
        np.exp(active_log_likelihood(log_shapes, days) - log_likelihood(log_shapes))
        for days in (first_age, first_age + horizon_days)
    )
    return p_active - p_active_no_purchase


def _sequence_log_probability(
    log_shapes: np.ndarray, successes: np.ndarray | int, trials: np.ndarray
) -> np.ndarray:
    """Return the beta-Bernoulli log probability of one sequence of ``successes`` in ``trials``."""

    def log_rising_factorials(base: float) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.log(base + np.arange(trials.max())))])

    a, b = np.exp(log_shapes)
    return (
        log_rising_factorials(a)[successes]
        + log_rising_factorials(b)[trials - successes]
        - log_rising_factorials(a + b)[trials]
    )


def _maximise_likelihood(log_likelihood: Callable[[np.ndarray], float]) -> np.ndarray:
    """Maximise by pattern search: take the best step, or halve the step size if none improves."""
    log_shapes = _INITIAL_LOG_SHAPES
    best_score = log_likelihood(_INITIAL_LOG_SHAPES)
    step_size = 1.0
    while step_size > 1e-3:
        candidates = log_shapes + step_size * np.concatenate(
            [_SEARCH_DIRECTIONS, -_SEARCH_DIRECTIONS]
        )
        candidates = candidates.clip(-_MAX_LOG_SHAPE, _MAX_LOG_SHAPE)
        scores = [log_likelihood(candidate) for candidate in candidates]
        if max(scores) > best_score + 1e-9:
            log_shapes = candidates[np.argmax(scores)]
            best_score = max(scores)
        else:
            step_size /= 2
    return log_shapes
