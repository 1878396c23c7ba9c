"""Backfill the retail report's daily summary metrics in a single run."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.literals import is_in_dates
from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.rows import filter_not_null
from tallyworks.plans.retail.promotions import DEFAULT_PROMOTIONS, Promotions
from tallyworks.sources.store import Store, Table, replace

DAILY_REPORT = Table("daily_report", partition="txn_date", sparse=True)


def backfill_daily_report(
    purchases: DataFrame,
    catalog: DataFrame,
    output: str,
    days: Collection[date] | None = None,
    promotions: Promotions = DEFAULT_PROMOTIONS,
) -> DataFrame:
    """Overwrite all partitions, or only those for ``days``, and return the full table."""
    if days is not None:
        purchases = purchases.filter(is_in_dates(F.col("txn_date"), days))
    store = Store(purchases.sparkSession, output)
    store.commit(
        replace(
            DAILY_REPORT, compute_daily_metrics(purchases, catalog, promotions), days
        )
    )
    return store.read(DAILY_REPORT)


def compute_daily_metrics(
    purchases: DataFrame,
    catalog: DataFrame,
    promotions: Promotions = DEFAULT_PROMOTIONS,
) -> DataFrame:
    """Compute each day's line count, top customers by lines and spend, and unsold product count.

    The unsold count is total catalog rows minus sold rows, which avoids a date-product cross join.
    """
    dated_purchases = filter_not_null(purchases, "txn_date")

    def top_customer_by(metric: str) -> Column:
        candidate = F.struct((-F.col(metric)).alias("behind"), "customer_id", metric)
        return F.min(F.when(F.isnotnull("customer_id"), candidate))

    top_by_lines = top_customer_by("line_count")
    top_by_spend = top_customer_by("spend")
    daily_metrics = (
        dated_purchases.groupBy("txn_date", "customer_id")
        .agg(*promotions.customer_figures())
        .groupBy("txn_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            top_by_lines["customer_id"].alias("busiest_customer"),
            top_by_lines["line_count"].alias("busiest_lines"),
            top_by_spend["customer_id"].alias("top_spender"),
            top_by_spend["spend"].alias("top_spend"),
        )
    )
    listing_counts = count_by_key(
        catalog, F.col("product_id").alias("item_id"), "listings"
    )
    sold_counts = (
        dated_purchases.select("txn_date", "item_id")
        .distinct()
        .join(listing_counts, "item_id")
        .groupBy("txn_date")
        .agg(F.sum("listings").alias("sold"))
    )
    unsold_count = catalog.agg(F.count("*")).scalar() - F.coalesce("sold", F.lit(0))
    return (
        daily_metrics.join(sold_counts, "txn_date", "left")
        .withColumn("unsold_products", unsold_count)
        .drop("sold")
    )
