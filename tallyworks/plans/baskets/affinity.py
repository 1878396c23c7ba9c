"""Item pairs, frequent itemsets and item centrality for selecting promotion candidates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.centrality import page_rank
from tallyworks.operators.cooccurrence import (
    MAX_NARROW_BASKET_SIZE,
    Baskets,
    find_frequent_itemsets,
    group_baskets,
    pair_counts,
)
from tallyworks.operators.joins import LookupTable

MIN_SUPPORT = Fraction(5, 10_000)


def build_baskets(
    purchases: DataFrame, max_narrow_size: int = MAX_NARROW_BASKET_SIZE
) -> Baskets:
    """Group purchases into baskets that jobs can reuse, ignoring quantities and prices."""
    return group_baskets(
        purchases, ["customer_id", "txn_date", "txn_time"], "item_id", max_narrow_size
    )


def pairs_with_lift(baskets: Baskets, min_count: int = 3) -> DataFrame:
    """Return item pairs that occur in at least ``min_count`` baskets, with their lift.

    A ``lift`` above 1 means the items co-occur more often than expected by chance.
    """
    pairs = pair_counts(baskets, min_count)
    item_counts = LookupTable(baskets.item_counts())
    for side in "ab":
        item_col = f"item_{side}"
        pairs = item_counts.join(
            pairs, [item_col], item=item_col, baskets=f"baskets_{side}"
        )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("together") * float(baskets.count()) / count_product
    columns = ["item_a", "item_b", "together", "baskets_a", "baskets_b"]
    return pairs.select(*columns, lift.alias("lift"))


def bundles(
    baskets: Baskets,
    min_count: int = 5,
    min_support: Fraction = MIN_SUPPORT,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` items.

    An itemset must occur in at least ``min_count`` baskets and meet ``min_support``.
    """
    total_baskets = baskets.count()
    count_threshold = max(min_count, math.ceil(min_support * total_baskets))
    return find_frequent_itemsets(baskets, count_threshold, max_size).select(
        _format_item_ids("items").alias("item_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def find_association_rules(
    baskets: Baskets,
    min_confidence: Fraction = Fraction(1, 5),
    min_count: int = 5,
    min_support: Fraction = MIN_SUPPORT,
    max_size: int = 4,
) -> DataFrame:
    """Derive association rules ``given_ids`` -> ``item_id`` from the itemsets of ``bundles``.

    ``confidence`` is the fraction of baskets containing the antecedent that also contain the
    consequent. ``lift`` is the confidence divided by the consequent's support.
    """
    total_baskets = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_count, math.ceil(min_support * total_baskets)), max_size
    )
    item_counts = baskets.item_counts()
    antecedents = itemsets.union(item_counts.select(F.array("item"), "baskets")).toDF(
        "given", "given_baskets"
    )
    rule_count = F.col("baskets")
    antecedent_count = F.col("given_baskets")
    return (
        itemsets.withColumn("item_id", F.explode("items"))
        .withColumn("given", F.array_remove("items", F.col("item_id")))
        .join(antecedents, "given")
        .filter(
            rule_count * min_confidence.denominator
            >= antecedent_count * min_confidence.numerator
        )
        .join(item_counts.toDF("item_id", "item_baskets"), "item_id")
        .select(
            _format_item_ids("given").alias("given_ids"),
            "item_id",
            rule_count,
            (rule_count / antecedent_count).alias("confidence"),
            (
                rule_count / antecedent_count * total_baskets / F.col("item_baskets")
            ).alias("lift"),
        )
    )


def compute_item_centrality(baskets: Baskets) -> DataFrame:
    """Compute each item's neighbours and PageRank (20 iterations) in the co-purchase graph."""
    return page_rank(baskets).withColumnRenamed("item", "item_id")


def _format_item_ids(items_col: str) -> Column:
    return F.array_join(F.col(items_col).cast("array<string>"), ",")
