"""Customer totals, rankings, RFM scores and cohort retention."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.literals import date_literal
from tallyworks.functions.money import money_sum, money_sum_or_zero
from tallyworks.operators.ordering import (
    exact_quantiles,
    top_per_group,
    with_row_number,
)
from tallyworks.operators.rows import filter_not_null
from tallyworks.plans.retail.promotions import DEFAULT_PROMOTIONS, Promotions
from tallyworks.workspace import materialize


def totals(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Return ``line_count`` and ``spend`` after promotions for each non-null customer id."""
    customer_purchases = filter_not_null(purchases, "customer_id")
    return customer_purchases.groupBy("customer_id").agg(*promotions.customer_figures())


def get_top_customer(customer_totals: DataFrame, metric: str) -> DataFrame:
    """Return the top customer by ``metric``, ties broken by lowest id; empty for empty input."""
    ranked = customer_totals.orderBy(F.desc(metric), "customer_id")
    return ranked.limit(1).select("customer_id", metric)


def build_leaderboard(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Return customer totals ranked by line count and by spend, ties broken by lowest id."""
    leaderboard = totals(purchases, promotions)
    leaderboard = with_row_number(
        leaderboard, [F.desc("line_count"), "customer_id"], "count_place"
    )
    return with_row_number(leaderboard, [F.desc("spend"), "customer_id"], "spend_place")


def compute_statistics(purchases: DataFrame) -> DataFrame:
    """Compute counts, price statistics and purchase date range per customer, before promotions.

    Null customer ids form their own group.
    """
    price = F.col("total_price")
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        money_sum(price).alias("price_sum"),
        F.try_divide(money_sum(price).cast("double"), F.count(price)).alias(
            "mean_price"
        ),
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
    )


def top_spenders_per_item(purchases: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` customers by spend for each item, before promotions."""
    customer_item_spend = (
        filter_not_null(purchases, "item_id", "customer_id")
        .groupBy("item_id", "customer_id")
        .agg(
            money_sum_or_zero("total_price").alias("spend"),
            F.count("*").alias("line_count"),
        )
    )
    top_spenders = top_per_group(
        customer_item_spend, ["item_id"], [F.desc("spend"), "customer_id"], top_k
    )
    return top_spenders.select("item_id", "place", "customer_id", "spend", "line_count")


def recency_frequency_spend(purchases: DataFrame) -> DataFrame:
    """Return each customer's recency in days as of the latest purchase date, line count and spend."""
    customers = materialize(
        filter_not_null(purchases, "customer_id", "txn_date")
        .groupBy("customer_id")
        .agg(
            F.max("txn_date").alias("last_day"),
            F.count("*").alias("line_count"),
            money_sum_or_zero("total_price").alias("spend"),
        )
    )
    max_date = customers.agg(F.max("last_day")).first()[0]
    recency = F.datediff(date_literal(max_date), "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "line_count", "spend")


def rfm_scores(purchases: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend by quantile, from 1 (worst) to ``num_buckets``.

    The score increases by one for each exact quantile exceeded, so equal values get equal scores
    and customer rows are never sorted. Only one row of quantiles per metric is collected.
    """
    customers = recency_frequency_spend(purchases)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("line_count"),
        "spend_score": F.col("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "value"
    )
    quantiles = {f"cut_{i}": Fraction(i, num_buckets) for i in range(1, num_buckets)}
    scores = dict.fromkeys(metrics, F.lit(1))
    for metric, *thresholds in exact_quantiles(
        metric_values, ["measure"], "value", quantiles
    ).collect():
        scores[metric] += sum(
            (metrics[metric] > threshold).cast("int") for threshold in thresholds
        )
    return customers.withColumns(scores)


def cohort_retention(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Compute weekly retention per cohort, with weeks starting on Monday.

    Cohorts are defined by first purchase week and whether the first purchase day earned a
    promotion. Both windows hold at most one row per calendar week in each partition.
    """
    txn_date = F.col("txn_date")
    weekly_activity = (
        filter_not_null(purchases, "customer_id", "txn_date")
        .groupBy("customer_id", F.trunc(txn_date, "week").alias("week"))
        .agg(
            F.min(txn_date).alias("first"),
            F.min(F.when(promotions.rewarded, txn_date)).alias("reward"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    cohort_columns = {
        "cohort_week": F.min("week").over(customer_window),
        "rewarded": F.min("reward")
        .over(customer_window)
        .eqNullSafe(F.min("first").over(customer_window)),
    }
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_activity.withColumns(cohort_columns)
        .groupBy(*cohort_columns, week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(*cohort_columns)),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
