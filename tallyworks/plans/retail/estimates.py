"""Approximate aggregates using sketches, which merge map-side and have bounded size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.rows import filter_not_null


def buyers_per_item(purchases: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Return each item's exact line count and HyperLogLog estimate of distinct buyers.

    The standard error is 1.2% at 13 bits. Low-cardinality sketches stay small and nearly exact.
    """
    approx_buyers = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", precision_bits)
    )
    by_item = filter_not_null(purchases, "item_id").groupBy("item_id")
    return by_item.agg(F.count("*").alias("line_count"), approx_buyers.alias("buyers"))


def daily_price_percentiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily line price percentiles with relative rank error at most 1 / ``accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    prices = F.percentile_approx(
        F.col("total_price").cast("double"), quantiles, accuracy
    )
    return (
        filter_not_null(purchases, "txn_date", "total_price")
        .groupBy("txn_date")
        .agg(F.count("*").alias("line_count"), prices.alias("prices"))
        .select("*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices")))
        .selectExpr("txn_date", "key AS pct", "line_count", "value AS price")
    )
