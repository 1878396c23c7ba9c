"""Product revenue and unsold product reports. The catalog may contain duplicate ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.literals import date_literal
from tallyworks.functions.money import money_sum_or_zero
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_n, with_row_number, with_running_totals
from tallyworks.operators.rows import filter_not_null

CATALOG_COLUMNS = ("product_id", "product_name", "total_value", "items_num")


def item_revenue(purchases: DataFrame, key_alias: str = "item_id") -> DataFrame:
    """Return ``revenue`` per purchased item, with the item id aliased to ``key_alias``."""
    by_item = filter_not_null(purchases, "item_id").groupBy(
        F.col("item_id").alias(key_alias)
    )
    return by_item.agg(money_sum_or_zero("total_price").alias("revenue"))


def name_order() -> list[Column]:
    """Return catalog sort keys: name in code point order, then the other columns, nulls last."""
    columns = ("product_name", "product_id", "total_value", "items_num")
    return [F.asc_nulls_last(name) for name in columns]


def revenue_by_name(
    purchases: DataFrame, catalog: DataFrame, first: int | None = None
) -> DataFrame:
    """Return sold catalog rows with revenue, numbered by name and limited to ``first`` if set."""
    sold_products = lookup_join(
        catalog, item_revenue(purchases, "product_id"), ["product_id"]
    )
    if first is None:
        # Salt the sort key with the partition id so many identical rows can span several tasks.
        sold_products = sold_products.withColumn("_partition", F.spark_partition_id())
        ranked = with_row_number(sold_products, [*name_order(), "_partition"])
    else:
        ranked = top_n(sold_products, name_order(), first)
    return ranked.select("place", *CATALOG_COLUMNS, "revenue")


def revenue_shares(purchases: DataFrame) -> DataFrame:
    """Rank items by descending revenue, with cumulative revenue and its share of the total."""
    running_totals = {"place": F.lit(1), "running_revenue": F.col("revenue")}
    ranked = with_running_totals(
        item_revenue(purchases), [F.desc("revenue"), "item_id"], running_totals
    )
    share = F.try_divide(
        F.col("running_revenue").cast("double"), F.col("running_revenue_total")
    )
    return ranked.select(
        "item_id", "revenue", *running_totals, share.alias("running_share")
    )


def not_sold(
    purchases: DataFrame, catalog: DataFrame, day: date | None = None
) -> DataFrame:
    """Return catalog rows with no purchases on ``day`` (default: the latest purchase date)."""
    day = day or purchases.agg(F.max("txn_date")).first()[0]
    sold_items = purchases.filter(F.col("txn_date") == date_literal(day))
    sold_items = sold_items.selectExpr("item_id AS product_id").distinct()
    return lookup_join(catalog, sold_items, ["product_id"], "left_anti")


def unsold_streaks(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalog id's number of days with sales and its longest and current unsold streak.

    The date range spans all purchases. Each product gets a sentinel row on the day after the range
    ends, so every streak, including the current one, is the gap before a row. Each product's
    window partition holds at most one row per day.
    """
    min_date, max_date = purchases.agg(F.min("txn_date"), F.max("txn_date")).first()
    start_date = date_literal(min_date)
    num_days = (max_date - min_date).days + 1 if min_date else 0
    sales = filter_not_null(purchases, "item_id", "txn_date").select(
        F.col("item_id").alias("product_id"),
        F.datediff("txn_date", start_date).alias("day"),
    )
    product_days = sales.unionByName(
        catalog.select("product_id", F.lit(num_days).alias("day"))
    ).distinct()

    day = F.col("day")
    gap = F.col("gap")
    is_sentinel = F.col("day") == num_days
    previous_day = F.lag(day, default=-1).over(
        Window.partitionBy("product_id").orderBy(day)
    )
    longest_then_earliest = gap.cast("bigint") * (num_days + 1) - day
    gap_start = F.when(gap > 0, F.date_add(start_date, day - gap))
    return (
        product_days.withColumn("gap", day - previous_day - 1)
        .groupBy("product_id")
        .agg(
            F.count_if(~is_sentinel).cast("int").alias("days_sold"),
            F.max(gap).alias("longest_unsold"),
            F.max_by(gap_start, longest_then_earliest).alias("longest_start"),
            F.max(F.when(is_sentinel, gap)).alias("current_unsold"),
        )
        .filter(F.isnotnull("current_unsold"))
    )
