"""Market basket queries over ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cooccurrence import Baskets
from tallyworks.plans.baskets import affinity
from tallyworks.sources.tables import read_table


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return affinity.build_baskets(read_table(spark, data_dir, "purchases"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs bought together at least three times, with their lift."""
    return affinity.pairs_with_lift(_load_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four items found in at least five baskets and 0.05% of baskets."""
    return affinity.bundles(_load_baskets(spark, data_dir))


def bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with at least 20% confidence, for designing gift promotions."""
    return affinity.find_association_rules(_load_baskets(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item centrality in the co-purchase graph, to pick anchor products for promotions."""
    return affinity.compute_item_centrality(_load_baskets(spark, data_dir))
