"""Model tests: holdout accuracy, data leakage and degenerate inputs."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyworks.plans.models.demand import forecast_demand
from tallyworks.plans.models.recommendations import recommend
from tallyworks.plans.models.returns import forecast_returns
from tallyworks.plans.models.segments import RFM_COLUMNS, segment_customers
from tallyworks.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan, settings, table

DAY = date(2024, 1, 1)


@pytest.fixture
def sample(spark, sample_dir):
    return read_table(spark, sample_dir, "purchases")


@pytest.fixture
def awkward(spark, awkward_dir, cluster_like):
    return read_table(spark, awkward_dir, "purchases")


def split(
    purchases, holdout_days: int, *required_columns
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split purchases into history and holdout sets, adding `age` in days before the latest date."""
    rows = purchases.dropna(subset=["txn_date", *required_columns]).toPandas()
    dates = pd.to_datetime(rows.txn_date)
    rows["age"] = (dates.max() - dates).dt.days
    return rows[rows.age >= holdout_days], rows[rows.age < holdout_days]


def items_by_customer(rows: pd.DataFrame) -> dict[int, set]:
    return rows.groupby("customer_id").item_id.agg(set).to_dict()


def run_and_check_recommendations(purchases, **options) -> dict[int, set]:
    purchased = items_by_customer(split(purchases, 14, "customer_id", "item_id")[0])
    catalog = set().union(*purchased.values())
    recommendations = recommend(purchases, **options).toPandas().sort_values("place")
    for _, group in recommendations.groupby("customer_id"):
        assert list(group.place) == list(range(1, len(set(group.item_id)) + 1))
        assert group.score.is_monotonic_decreasing and np.isfinite(group.score).all()
    recommended = items_by_customer(recommendations)
    assert set(recommended) <= set(purchased)
    for customer, items in purchased.items():
        assert recommended.get(customer, set()) <= catalog - items
        assert len(recommended.get(customer, ())) == min(10, len(catalog - items))
    return recommended


def test_recommendations_beat_popularity_baseline(sample):
    purchased, holdout = map(
        items_by_customer, split(sample, 14, "customer_id", "item_id")
    )
    buyer_counts = Counter(item for items in purchased.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    recommended = run_and_check_recommendations(sample)
    hits = 0
    baseline_hits = 0
    for customer in purchased.keys() & holdout.keys():
        best_sellers = [
            item for item in popular_items if item not in purchased[customer]
        ][:10]
        hits += bool(holdout[customer] & recommended[customer])
        baseline_hits += bool(holdout[customer] & set(best_sellers))
    assert hits >= 1.4 * baseline_hits > 0


def test_recommendations_with_few_candidate_items(awkward):
    assert run_and_check_recommendations(awkward)


def test_recommendations_match_brute_force_scoring(spark, cluster_like):
    baskets = [range(95), *([1, 2 + n % 3, 10 + n, 60 + n] for n in range(40))]
    rows = [
        (DAY, "t", n, item, 1, None, DAY)
        for n, items in enumerate(baskets)
        for item in items
    ]
    rows += [(DAY, "t", n, 2 + (n - 1) % 3, 1, None, DAY) for n in range(41)] * 9
    purchases = table(
        spark, "purchases", [*rows, (DAY + timedelta(14), "t", 1, 1, 1, None, DAY)]
    )
    buyer_counts = Counter(item for items in baskets for item in items)
    expected = []
    for customer, purchased in enumerate(baskets):
        peers = baskets[customer % 3 :: 3]
        peer_counts = Counter(item for items in peers for item in items)
        scores = {
            n: (peer_counts[n] + buyer_counts[n] * (5 / 41)) / (len(peers) + 5)
            for n in buyer_counts
        }
        top_items = sorted(
            buyer_counts.keys() - purchased, key=lambda item: (-scores[item], item)
        )[:10]
        expected += [
            (customer, i + 1, item, scores[item]) for i, item in enumerate(top_items)
        ]
    assert_rows(recommend(purchases, prior=5), expected)


def test_candidates_and_history_are_not_broadcast_when_rankings_are_large(spark):
    rows = [
        (DAY, "t", n, (n + offset) % 30, 1, None, DAY)
        for n in range(40)
        for offset in range(3)
    ]
    purchases = table(
        spark, "purchases", [*rows, (DAY + timedelta(14), "t", 1, 1, 1, None, DAY)]
    )
    expected = recommend(purchases).collect()
    with settings(spark, {"spark.tallyworks.broadcastBytes": "1000"}):
        recommendations = recommend(purchases)
        assert_rows(recommendations, expected)
    assert len(expected) == 400
    assert "Broadcast" not in get_physical_plan(recommendations)


def run_and_check_return_forecast(purchases) -> pd.DataFrame:
    history, holdout = split(purchases, 14, "customer_id")
    forecast = (
        forecast_returns(purchases).toPandas().set_index("customer_id").sort_index()
    )
    assert (
        forecast.last_day.to_dict()
        == history.groupby("customer_id").txn_date.max().to_dict()
    )
    assert list(forecast.came_back) == list(forecast.index.isin(holdout.customer_id))
    assert forecast.probability.between(0, 1).all()
    return forecast


@pytest.mark.parametrize("days", [21, 28, 30, 56, 1_000])
def test_return_forecast_beats_recency_and_base_rate_baselines(sample, days):
    max_date = sample.agg(F.max("txn_date")).first()[0]
    forecast = run_and_check_return_forecast(
        sample.where(F.col("txn_date") > max_date - timedelta(days))
    )
    labels = forecast.came_back

    def roc_auc(scores: pd.Series) -> float:
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert roc_auc(forecast.probability) > roc_auc(forecast.last_day)
    relative_brier_score = ((forecast.probability - labels) ** 2).mean() / labels.var(
        ddof=0
    )
    assert relative_brier_score < {56: 0.9, 1_000: 0.85}.get(days, 1)


def test_return_forecast_on_edge_case_data(awkward):
    assert len(run_and_check_return_forecast(awkward))


@pytest.mark.parametrize("model", [forecast_returns, segment_customers])
def test_models_run_in_session_with_observed_metrics(spark, awkward_dir, model):
    """Such a session is not serialisable, so a model referencing it cannot be sent to executors."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert model(read_table(spark, awkward_dir, "purchases")).collect()


def run_and_check_demand_forecast(purchases) -> pd.DataFrame:
    history, holdout = split(purchases, 7, "item_id", "items_num")
    forecast = forecast_demand(purchases).toPandas().set_index("item_id").sort_index()
    assert list(forecast.index) == sorted(set(history.item_id))
    weeks = {"actual_units": holdout, "previous_units": history.query("age < 14")}
    for column, rows in weeks.items():
        units = rows.astype({"items_num": "int64"}).groupby("item_id").items_num.sum()
        assert list(forecast[column]) == list(
            units.reindex(forecast.index, fill_value=0)
        )
    assert (
        np.isfinite(forecast.forecast_units).all()
        and (forecast.forecast_units >= 0).all()
    )
    return forecast


def test_demand_forecast_beats_previous_week_baseline(sample):
    forecast = run_and_check_demand_forecast(sample)
    errors = forecast.sub(forecast.actual_units, axis=0).abs().sum()
    assert errors.forecast_units < 0.85 * errors.previous_units


def test_demand_forecast_on_edge_case_data(awkward):
    assert len(run_and_check_demand_forecast(awkward))


@pytest.mark.parametrize("model", [recommend, forecast_returns, forecast_demand])
def test_holdout_data_does_not_leak_into_model(sample, model):
    max_date = sample.agg(F.max("txn_date")).first()[0]
    is_holdout = F.col("txn_date") > max_date - timedelta(
        7 if model is forecast_demand else 14
    )
    perturbed = sample.withColumns(
        {
            name: F.when(is_holdout, F.col(name) + 1).otherwise(F.col(name))
            for name in ("customer_id", "item_id", "items_num")
        }
    )
    expected, actual = (
        model(df).drop("came_back", "actual_units") for df in (sample, perturbed)
    )
    assert_rows(actual, expected.collect())


def test_forecasts_with_single_day_of_history(spark):
    rows = [(DAY + timedelta(n), "t", 1, 1, 4, Decimal(1), DAY) for n in (0, 14)]
    purchases = table(spark, "purchases", rows)
    assert_rows(forecast_returns(purchases), [(1, DAY, True, 0.5)])
    assert_rows(forecast_demand(purchases, held_out_days=14), [(1, 4, 0, 4.0)])


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(sample):
    segments = segment_customers(sample).toPandas()
    points = np.log1p(
        segments[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    points = (points - points.mean(0)) / points.std(0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    costs = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(100):
            labels = squared_distances(labels).argmin(1)
        costs.append(squared_distances(labels).min(1).sum())

    labels = segments.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(1) == labels).mean() >= 0.97
    assert squared_distances(labels)[np.arange(len(labels)), labels].sum() <= 1.1 * min(
        costs
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_all_segments_are_used_given_enough_distinct_points(spark, distinct):
    prices = ["-5", "1000000", "1000000.01", "1000000.02", "1000000.03", "7"][:distinct]
    prices += ["0"] * 300
    rows = [(DAY, "t", n, 1, 1, Decimal(price), DAY) for n, price in enumerate(prices)]
    segments = segment_customers(table(spark, "purchases", rows)).collect()
    assert {row.segment for row in segments} == set(range(min(distinct, 5)))
    assert len({row.segment for row in segments if row.spend <= 0}) == 1
