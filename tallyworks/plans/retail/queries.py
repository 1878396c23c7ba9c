"""Retail queries over the ``purchases`` and ``products`` tables or their raw feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import cast_decimals_to_double
from tallyworks.plans.retail import (
    audits,
    backfill,
    cube,
    customers,
    estimates,
    price_check,
    products,
    promotions,
    report,
)
from tallyworks.sources.tables import read_table, table_path
from tallyworks.workspace import create_scratch_folder


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _read_purchases_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_purchases(spark, data_dir), read_table(spark, data_dir, "products")


def retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retail report from raw feeds: line count, top customers, sold and unsold products."""
    return report.run_retail_report(
        spark,
        table_path(data_dir, "product_lines"),
        table_path(data_dir, "purchase_lines"),
        create_scratch_folder(spark, "retail-report"),
    )


def daily_retail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report's summary metrics over the full history and store them by day."""
    output_dir = create_scratch_folder(spark, "daily-report")
    return cast_decimals_to_double(
        backfill.backfill_daily_report(
            *_read_purchases_and_catalog(spark, data_dir), output_dir
        )
    )


def promoted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase lines with discounts applied and free gift lines added."""
    purchases = _read_purchases(spark, data_dir).drop("file_day")
    return cast_decimals_to_double(promotions.apply_promotions(purchases))


def promo_bonus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lines and free gift lines over the full history, after promotions."""
    return promotions.apply_promotions(_read_purchases(spark, data_dir)).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line_kind") == "bonus").alias("bonus_lines"),
    )


def promo_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily promotion costs and rewarded customer counts."""
    return cast_decimals_to_double(
        promotions.daily_cost(_read_purchases(spark, data_dir))
    )


def promo_missed_by_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who missed a promotion because their daily quantity was split across lines."""
    return cast_decimals_to_double(
        promotions.missed_by_split_lines(_read_purchases(spark, data_dir))
    )


def promo_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items returned within two weeks after earning a reward, which may indicate abuse."""
    return promotions.returns_after_reward(_read_purchases(spark, data_dir))


def promo_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a discount's reach and cost per item for minimum quantities of 1 to 10."""
    return cast_decimals_to_double(
        promotions.threshold_sweep(_read_purchases(spark, data_dir))
    )


def top_customer_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the most purchase lines overall, including gifts."""
    return customers.get_top_customer(
        customers.totals(_read_purchases(spark, data_dir)), "line_count"
    )


def top_customer_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest total spend after discounts."""
    return cast_decimals_to_double(
        customers.get_top_customer(
            customers.totals(_read_purchases(spark, data_dir)), "spend"
        )
    )


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by line count and by spend, after promotions."""
    return cast_decimals_to_double(
        customers.build_leaderboard(_read_purchases(spark, data_dir))
    )


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line and item counts, price statistics, and first and last dates per customer."""
    return cast_decimals_to_double(
        customers.compute_statistics(_read_purchases(spark, data_dir))
    )


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend for each item."""
    return cast_decimals_to_double(
        customers.top_spenders_per_item(_read_purchases(spark, data_dir))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.rfm_scores(_read_purchases(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for new customers with and without a first-day promotion."""
    return customers.cohort_retention(_read_purchases(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue for each catalog row with sales, ordered by name."""
    return cast_decimals_to_double(
        products.revenue_by_name(*_read_purchases_and_catalog(spark, data_dir))
    )


def product_revenue_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten catalog rows with sales, by name, without a full sort."""
    return cast_decimals_to_double(
        products.revenue_by_name(
            *_read_purchases_and_catalog(spark, data_dir), first=10
        )
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue with their cumulative share, for Pareto analysis."""
    return cast_decimals_to_double(
        products.revenue_shares(_read_purchases(spark, data_dir))
    )


def products_not_sold(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return catalog rows with no sales on ``day``, which defaults to the latest day."""
    return cast_decimals_to_double(
        products.not_sold(*_read_purchases_and_catalog(spark, data_dir), day)
    )


def product_unsold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's longest and current streak of days without a sale."""
    return products.unsold_streaks(*_read_purchases_and_catalog(spark, data_dir))


def unknown_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue excluded from product reports because the item is missing from the catalog."""
    return cast_decimals_to_double(
        audits.find_unknown_items(*_read_purchases_and_catalog(spark, data_dir))
    )


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase lines and the excess revenue they contribute."""
    return cast_decimals_to_double(
        audits.find_duplicate_lines(_read_purchases(spark, data_dir))
    )


def purchase_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay distribution of purchase lines, for sizing the backfill window."""
    return cast_decimals_to_double(
        audits.arrival_delay_distribution(_read_purchases(spark, data_dir))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose unit price differs from the item's median by more than a factor of ten."""
    return cast_decimals_to_double(
        audits.find_price_outliers(_read_purchases(spark, data_dir))
    )


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per item."""
    return estimates.buyers_per_item(_read_purchases(spark, data_dir))


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of line prices."""
    return estimates.daily_price_percentiles(_read_purchases(spark, data_dir))


def sales_at_catalog_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new purchase line to its catalog price as of the transaction date."""
    feed_paths = (
        table_path(data_dir, name) for name in ("product_lines", "purchase_lines")
    )
    output_dir = create_scratch_folder(spark, "price-check")
    return cast_decimals_to_double(
        price_check.run_price_check(spark, *feed_paths, output_dir)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, buyers, units and revenue by week, product and line kind, with all subtotals."""
    output_dir = create_scratch_folder(spark, "sales-cube")
    return cast_decimals_to_double(
        cube.store_sales_cube(_read_purchases(spark, data_dir), output_dir)
    )
