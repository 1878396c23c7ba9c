"""Check every exact query against its reference SQL definition."""

import re

import pytest

from tallyworks.definitions import has_sql_definition
from tallyworks.registry import QUERIES
from tests.support import assert_matches_sql_definition, recorded_plans

EXACT_QUERIES = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in EXACT_QUERIES]

# Queries that do arithmetic on dates or amounts, or partition their output by day.
ARITHMETIC_QUERIES = """
    retail_report daily_retail_backfill customer_leaderboard customer_stats customer_rfm_scores
    customer_cohort_retention promo_returns promo_threshold_sweep products_not_sold
    unit_price_outliers daily_top_pushers purchase_ingest archive_event_merge
    daily_sales_incremental stream_daily_product_revenue stream_hourly_event_counts
    stream_push_sessions stream_pushes_before_pull_request sales_cube
""".split()

# Matches a cross join, a row-at-a-time Python UDF, or an unpartitioned window.
UNSCALABLE_PLAN_PATTERN = r"Cartesian|NestedLoop|BatchEvalPython|windowspecdefinition\((specified|\S+ (A|DE)SC)"


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    with recorded_plans() as plans:
        assert_matches_sql_definition(
            QUERIES[name](spark, sample_dir), name, sample_dir
        )
    assert any("FileScan" in plan for plan in plans)
    assert not [plan for plan in plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_data_without_broadcasts(
    spark, cluster_like, awkward_dir, name
):
    assert_matches_sql_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", ARITHMETIC_QUERIES)
def test_matches_sql_on_boundary_dates_and_amounts(spark, extreme_dir, name):
    assert_matches_sql_definition(QUERIES[name](spark, extreme_dir), name, extreme_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql_definition(QUERIES[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_queries_and_models_return_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
