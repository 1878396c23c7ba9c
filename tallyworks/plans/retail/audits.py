"""Data quality checks for purchase lines that distort the reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import from_cents, money_sum_or_zero
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import exact_quantiles, with_running_totals
from tallyworks.operators.rows import filter_not_null

LINE_COLUMNS = (
    "txn_date",
    "txn_time",
    "customer_id",
    "item_id",
    "items_num",
    "total_price",
)


def find_unknown_items(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales whose item id is null or not in the catalog. Product reports drop these."""
    item_sales = purchases.groupBy("item_id").agg(
        F.count("*").alias("line_count"),
        money_sum_or_zero("total_price").alias("revenue"),
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
    )
    catalog_ids = catalog.selectExpr("product_id AS item_id").distinct()
    return item_sales.join(catalog_ids, "item_id", "left_anti")


def find_duplicate_lines(purchases: DataFrame) -> DataFrame:
    """Return lines duplicated within or across files, with the excess revenue they add."""
    return (
        purchases.groupBy(*LINE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("file_day").alias("first_file_day"),
            F.max("file_day").alias("last_file_day"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess_revenue", F.col("total_price") * (F.col("copies") - 1))
    )


def arrival_delay_distribution(purchases: DataFrame) -> DataFrame:
    """Aggregate dated lines by arrival delay in days, with the cumulative share of lines."""
    delays = (
        filter_not_null(purchases, "txn_date")
        .groupBy(F.datediff("file_day", "txn_date").alias("days_late"))
        .agg(
            F.count("*").alias("line_count"),
            money_sum_or_zero("total_price").alias("revenue"),
        )
    )
    cumulative = with_running_totals(
        delays, ["days_late"], {"arrived": F.col("line_count")}
    )
    return cumulative.selectExpr(
        *delays.columns, "arrived / arrived_total AS share_arrived"
    )


def find_price_outliers(purchases: DataFrame, factor: int = 10) -> DataFrame:
    """Return sales whose unit price is over ``factor`` times above or below the item's median.

    Uses the exact lower median. Unit prices are integer cents, rounded half up, because integer
    division is much faster than decimal division.
    """
    columns = ["txn_date", "customer_id", "item_id", "items_num"]
    sales = purchases.filter(
        "item_id IS NOT NULL AND items_num > 0 AND total_price >= 0"
    )
    sales = sales.selectExpr(
        *columns,
        "(bigint(total_price * 100) + items_num div 2) div items_num AS unit_price",
    )
    medians = exact_quantiles(
        sales, ["item_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )

    def exceeds_by_factor(price_col: str, reference_col: str) -> Column:
        return F.col(price_col) > F.try_multiply(reference_col, F.lit(factor))

    price_columns = [
        from_cents(name).alias(name) for name in ("unit_price", "median_price")
    ]
    return (
        lookup_join(sales, medians, ["item_id"])
        .filter(
            exceeds_by_factor("unit_price", "median_price")
            | exceeds_by_factor("median_price", "unit_price")
        )
        .select(*columns, *price_columns)
    )
