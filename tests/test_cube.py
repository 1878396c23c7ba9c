"""Compare the sales cube with Spark's built-in cube, using synthetic purchases."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.retail.cube import DIMENSIONS, build_sales_cube
from tallyworks.plans.retail.promotions import (
    DEFAULT_PROMOTIONS,
    Promotions,
    apply_promotions,
)
from tests.support import assert_rows, collect_operator_metrics, table

MONDAY = date(2024, 1, 1)
ALL_KINDS_ON_ONE_ITEM = Promotions(discount_item=25, bonus_item=25, gift_item=25)


@pytest.mark.parametrize("promotions", [DEFAULT_PROMOTIONS, ALL_KINDS_ON_ONE_ITEM])
@pytest.mark.parametrize("size", [0, 1, 300])
def test_matches_builtin_cube_with_nulls_and_duplicates(
    spark, cluster_like, promotions, size
):
    column_values = [
        [None, MONDAY, date(2024, 1, 7), date(2024, 1, 8), date(2024, 3, 1)],
        ["t"],
        [None, *range(8)],
        [None, 1, 25, 70, 81],
        [None, -1, 0, 1, 2, 5],
        [None, Decimal("-0.01"), Decimal("9.99"), Decimal("9999999999999999.99")],
        [MONDAY],
    ]
    choose = random.Random(0).choice
    purchases_df = table(
        spark, "purchases", [tuple(map(choose, column_values)) for _ in range(size)] * 2
    )
    expected_df = (
        apply_promotions(purchases_df, promotions)
        .withColumn("week_start", F.trunc("txn_date", "week"))
        .cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("buyers"),
            F.zeroifnull(F.sum("items_num")).alias("units"),
            F.sum(F.zeroifnull("total_price")).alias("revenue"),
        )
        .select("rolled_up", *DIMENSIONS, "line_count", "buyers", "units", "revenue")
    )
    cube_df = build_sales_cube(purchases_df, promotions)
    assert cube_df.dtypes == expected_df.dtypes
    assert_rows(cube_df, expected_df.collect())


def test_customers_are_not_duplicated_per_grouping_set(spark):
    rows = [
        (MONDAY, "t", customer_id, 1, 1, Decimal(1), MONDAY)
        for customer_id in range(200)
    ]
    cube_df = build_sales_cube(table(spark, "purchases", rows))
    assert max(
        collect_operator_metrics(cube_df, "HashAggregate", "numOutputRows")
    ) <= 2 * len(rows)


def test_hot_customer_and_item_are_aggregated_before_shuffle(spark):
    rows = [(MONDAY, "t", 7, 1, 1, Decimal(price), MONDAY) for price in range(1_000)]
    cube_df = build_sales_cube(table(spark, "purchases", rows).coalesce(1))
    assert (
        max(collect_operator_metrics(cube_df, "Exchange", "shuffleRecordsWritten")) <= 8
    )
