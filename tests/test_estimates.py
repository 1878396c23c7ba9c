"""Compare sketches with exact results, on edge cases and inputs large enough to fill the sketches."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyworks.plans.activity.estimates import (
    estimate_active_pushers,
    estimate_heavy_hitters,
)
from tallyworks.plans.retail.estimates import buyers_per_item, daily_price_percentiles
from tallyworks.sources.tables import read_table


@pytest.fixture(params=[0, 200_000], ids=["awkward", "large"])
def extra(spark, request):
    return spark.range(request.param, numPartitions=6)


@pytest.fixture
def purchases(spark, awkward_dir, extra):
    generated_df = extra.selectExpr(
        "date_add(DATE '2024-06-01', int(id % 3)) AS txn_date",
        "id div 2 AS customer_id",
        "bigint(log2(id + 1)) + 1000 AS item_id",
        "cast(hash(id) / 100 AS decimal(18,2)) AS total_price",
    )
    return (
        read_table(spark, awkward_dir, "purchases")
        .select(*generated_df.columns)
        .union(generated_df)
    )


@pytest.fixture
def events(spark, awkward_dir, extra):
    login_expr = (
        "if(id % 4 = 0, 'busy' || int(sqrt(id div 4 % 2500)), string(id % 150001))"
    )
    generated_df = extra.selectExpr(
        "'PushEvent' AS event_type",
        f"struct(id, {login_expr} AS login) AS actor",
        "TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(int(id % 7 * 2)) AS created_at",
    )
    return read_table(spark, awkward_dir, "repo_events").unionByName(
        generated_df, allowMissingColumns=True
    )


def collect_groups(df) -> dict:
    groups = defaultdict(list)
    for key, value in zip(*(column.to_pylist() for column in df.toArrow())):
        if key is not None:
            groups[key].append(value)
    return groups


def test_buyers_per_item(purchases):
    customers_by_item = collect_groups(purchases.select("item_id", "customer_id"))
    estimates = buyers_per_item(purchases).collect()
    assert sorted(row.item_id for row in estimates) == sorted(customers_by_item)
    for item_id, line_count, estimated_buyers in estimates:
        exact_buyers = len(set(customers_by_item[item_id]) - {None})
        assert line_count == len(customers_by_item[item_id])
        assert abs(estimated_buyers - exact_buyers) <= 0.05 * exact_buyers


def test_daily_price_percentiles(purchases):
    prices_by_day = collect_groups(purchases.select("txn_date", "total_price").dropna())
    estimates = daily_price_percentiles(purchases).collect()
    assert len(estimates) == 3 * len(prices_by_day)
    for day, percentile, line_count, price in estimates:
        prices = sorted(map(float, prices_by_day[day]))
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        tolerance = 0.005 * line_count + 1
        assert line_count == len(prices) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= line_count * percentile / 100
            <= max_rank + tolerance
        )


def test_active_pushers(events):
    pushes_df = events.filter("event_type = 'PushEvent'")
    logins_by_day = collect_groups(
        pushes_df.selectExpr("date(created_at) AS day", "actor.login").dropna()
    )
    estimates = estimate_active_pushers(events).collect()
    assert sorted(row.push_day for row in estimates) == sorted(logins_by_day)
    for day, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7), window_estimates):
            exact_count = len(
                {
                    login
                    for n in range(window_days)
                    for login in logins_by_day.get(day - timedelta(n), [])
                }
            )
            assert abs(estimate - exact_count) <= 0.025 * exact_count


def test_heavy_hitters(events):
    logins_df = events.filter("event_type = 'PushEvent'").select("actor.login").dropna()
    exact_counts = Counter(logins_df.toArrow()[0].to_pylist())
    estimates = dict(estimate_heavy_hitters(events).collect())
    total_pushes = exact_counts.total()
    assert (
        {login for login, n in exact_counts.items() if n >= 0.005 * total_pushes}
        <= set(estimates)
        != set()
    )
    for login, estimate in estimates.items():
        assert exact_counts[login] >= 0.004 * total_pushes
        assert abs(estimate - exact_counts[login]) <= math.ceil(0.001 * total_pushes)
