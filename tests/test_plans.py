"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyworks.registry import QUERIES
from tests.support import get_physical_plan, recorded_plans, settings


@pytest.fixture
def plan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "square_map",
        "even_filter",
        "replicate_rows",
        "promoted_purchases",
        "feed_quarantine",
    ],
)
def test_narrow_queries_avoid_python_udfs_and_shuffles(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    ["event_leaderboard_top10", "product_revenue_top10", "top_customer_by_spend"],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    physical_plan = plan(name)
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


@pytest.mark.parametrize(
    "name", ["push_event_extract", "commit_author_totals", "repo_employee_share"]
)
def test_push_queries_use_predicate_pushdown_and_prune_message_column(plan, name):
    physical_plan = plan(name)
    assert "EqualTo(event_type,PushEvent)" in physical_plan
    assert "message" not in physical_plan


def test_employee_list_is_broadcast(plan):
    assert "BroadcastHashJoin" in plan("repo_employee_share")


def test_promotion_item_filter_is_pushed_down(plan):
    assert "In(item_id, [25,81])" in plan("promo_missed_by_split_lines")


def test_fold_by_key_shuffles_once_without_collect_list(plan):
    physical_plan = plan("fold_by_key")
    assert physical_plan.count("Exchange") == 1 and "collect_list" not in physical_plan


def test_push_report_scans_archive_once(plan):
    assert plan("employee_push_report").count("archive_lines") == 1


@pytest.fixture
def steps(plan):
    """Return a function that concatenates a query's intermediate write plans and its final plan."""

    def get_all_plans(name: str) -> str:
        with recorded_plans() as plans:
            final_plan = plan(name)
        return "".join([*plans, final_plan])

    return get_all_plans


def test_retail_report_scans_each_feed_once(steps):
    plans = steps("retail_report")
    assert (
        plans.count("purchase_lines.parquet")
        == plans.count("product_lines.parquet")
        == 1
    )


def test_employee_semi_join_runs_before_any_shuffle(steps):
    join_subtree = steps("allowlisted_leaderboard").partition("LeftSemi")[2]
    assert "repo_events" in join_subtree.partition("Exchange")[0]


@pytest.mark.parametrize(
    "name, inputs, sorts, shuffles",
    [
        ("positional_zip", ["word_list", "number_list"], 2, 6),
        ("partition_layout_report", ["int_pairs"], 0, 3),
        ("daily_top_pushers", ["repo_events"], 0, 7),
    ],
)
def test_inputs_are_scanned_once_and_shuffle_count_is_bounded(
    steps, name, inputs, sorts, shuffles
):
    plans = steps(name)
    assert [plans.count(f"{table}.parquet") for table in inputs] == [1] * len(inputs)
    assert plans.count("Exchange rangepartitioning") == sorts
    assert plans.count("- Exchange") <= shuffles
