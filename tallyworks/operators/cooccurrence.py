"""Exact item co-occurrence statistics for baskets of any size.

A *narrow* basket has at most ``width`` items, is stored as one array, and has a bounded cost.
A *wide* basket is never collected into an array. It keeps one row per item, and each statistic
handles it exactly through lookups instead of enumerating its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable, lookup_join
from tallyworks.operators.ordering import top_per_group, with_row_number
from tallyworks.operators.rows import filter_not_null
from tallyworks.workspace import materialize

MAX_NARROW_BASKET_SIZE = 128


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size into narrow and wide representations.

    ``narrow`` holds the sorted ``items`` of each narrow basket. ``wide`` holds the distinct
    (``basket``, ``size``, ``item``) rows of the ``wide_count`` wide baskets, numbered by
    descending size, or is None if there are none.
    """

    narrow: DataFrame
    wide: DataFrame | None
    wide_count: int
    width: int

    def count(self) -> int:
        """Return the total number of baskets."""
        return self.narrow.count() + self.wide_count

    def members(self) -> DataFrame:
        """Return one row per ``item`` per basket, with the basket's ``size``."""
        rows = self.narrow.select(
            F.size("items").alias("size"), F.explode("items").alias("item")
        )
        return rows if self.wide is None else rows.unionByName(self.wide.drop("basket"))

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.members().groupBy("item").agg(F.count("*").alias("baskets"))

    def narrow_pairs(self) -> DataFrame:
        """Return one row per pair ``item_a`` < ``item_b`` in each narrow basket."""
        exploded = self.narrow.select(
            "items", F.posexplode("items").alias("at", "item_a")
        )
        return exploded.select("item_a", F.explode(_later_items()).alias("item_b"))


def group_baskets(
    lines: DataFrame,
    keys: Sequence[str],
    item_col: str,
    width: int = MAX_NARROW_BASKET_SIZE,
) -> Baskets:
    """Group distinct integer items into baskets by ``keys``, dropping null keys and items."""
    valid_lines = filter_not_null(lines, *keys, item_col).select(*keys, item_col)
    keys = [f"key_{i}" for i in range(len(keys))]
    members = valid_lines.toDF(*keys, "item")
    wide, wide_count = None, 0
    # Row counts are cheap, so count distinct items only for baskets with more than `width` rows.
    wide_candidates = LookupTable(
        members.groupBy(*keys).count().filter(F.col("count") > width).select(*keys)
    )
    if wide_candidates.count:
        deduped = materialize(
            wide_candidates.join(members, keys, "left_semi").distinct()
        )
        sizes = (
            deduped.groupBy(*keys)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > width)
        )
        wide_ids = LookupTable(
            with_row_number(sizes, [F.desc("size"), *keys], "basket"), stored=True
        )
        if wide_count := wide_ids.count:
            wide = materialize(
                wide_ids.join(deduped, keys).select("basket", "size", "item")
            )
            members = wide_ids.join(members, keys, "left_anti")
    narrow = members.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return Baskets(materialize(narrow.select("items")), wide, wide_count, width)


def pair_counts(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` found ``together`` in ``min_support`` or more baskets.

    Uses prefix filtering: a frequent pair must also co-occur outside the ``min_support - 1``
    widest baskets of either item. Those baskets are excluded from candidate generation and are
    only probed for candidate pairs found elsewhere.
    """
    if min_support < 1:
        raise ValueError(f"at_least must be 1 or more, not {min_support}")
    pair_cols = ["item_a", "item_b"]
    support = F.count("*").alias("together")
    if baskets.wide is None:
        counts = baskets.narrow_pairs().groupBy(*pair_cols).agg(support)
        return counts.filter(F.col("together") >= min_support)

    widest = top_per_group(baskets.wide, ["item"], ["basket"], min_support - 1)
    deferred_baskets = LookupTable(
        widest.groupBy("item").agg(F.collect_list("basket").alias("baskets"))
    )
    prefix_rows = materialize(
        baskets.wide.join(widest, ["basket", "item"], "left_anti")
    )
    wide_pairs = (
        _pair_wide_basket_items(prefix_rows, prefix_rows, baskets.width)
        .filter("item_a < item_b")
        .drop("basket")
    )
    candidates = materialize(
        baskets.narrow_pairs().unionByName(wide_pairs).groupBy(*pair_cols).agg(support)
    )

    def probe_deferred(item_col: str, other_col: str, members: DataFrame) -> DataFrame:
        probes = deferred_baskets.join(candidates, [item_col], item=item_col)
        probes = probes.select(*pair_cols, F.explode("baskets").alias("basket"))
        matches = probes.join(
            members.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        return matches.select(*pair_cols)

    extra_support = probe_deferred("item_a", "item_b", baskets.wide)
    extra_support = (
        extra_support.unionByName(probe_deferred("item_b", "item_a", prefix_rows))
        .groupBy(*pair_cols)
        .count()
    )
    return (
        lookup_join(candidates, extra_support, pair_cols, "left")
        .select(
            *pair_cols, (F.col("together") + F.zeroifnull("count")).alias("together")
        )
        .filter(F.col("together") >= min_support)
    )


def count_neighbours(baskets: Baskets, narrow_edges: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``item`` that co-occurs with another.

    ``narrow_edges`` holds the distinct pairs of the narrow baskets in both directions. Items in
    exactly the same wide baskets share a signature (``kind``), and the size of the union of those
    baskets is computed once per signature: the widest basket contributes its size, and only the
    signatures outside it are enumerated.
    """
    edges = narrow_edges.selectExpr("item_b AS item", "item_a AS other")
    if baskets.wide is None:
        return edges.groupBy("item").agg(F.count("*").alias("neighbours"))

    signature = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    signatures = LookupTable(baskets.wide.groupBy("item").agg(signature.alias("kind")))
    members = LookupTable(
        signatures.join(baskets.wide, ["item"])
        .groupBy("basket", "size", "kind")
        .count()
    )
    widest = LookupTable(
        top_per_group(members.table, ["kind"], ["basket"], 1).drop("place")
    )

    def exclude_pairs_in_widest(pairs: DataFrame) -> DataFrame:
        with_widest = widest.join(pairs, ["kind"], "left").select(
            *pairs.columns, "basket"
        )
        return members.join(
            with_widest, ["basket", "partner"], "left_anti", kind="partner"
        )

    sizes = members.table.groupBy("basket").agg(F.count("*").alias("size"))
    basket_signatures = lookup_join(
        members.table.selectExpr("basket", "kind AS item"), sizes, ["basket"]
    )
    non_widest = widest.join(
        basket_signatures, ["basket", "item"], "left_anti", kind="item"
    )
    signature_pairs = _pair_wide_basket_items(
        non_widest, basket_signatures, baskets.width
    ).drop("basket")
    distinct_pairs = LookupTable(signature_pairs.toDF("kind", "partner").distinct())
    outside_pairs = exclude_pairs_in_widest(distinct_pairs.table).select(
        "kind", "partner"
    )
    partial_counts = widest.join(outside_pairs, ["partner"], kind="partner").select(
        "kind", "count"
    )
    partial_counts = partial_counts.union(widest.table.selectExpr("kind", "size - 1"))
    signature_degrees = partial_counts.groupBy("kind").agg(
        F.sum("count").alias("count")
    )
    wide_degrees = lookup_join(signatures.table, signature_degrees, ["kind"])

    edges = signatures.join(edges, ["item"], "left")
    edges = signatures.join(edges, ["other"], "left", item="other", kind="partner")
    narrow_only = distinct_pairs.join(
        exclude_pairs_in_widest(edges), ["kind", "partner"], "left_anti"
    )
    counts = wide_degrees.select("item", "count").union(
        narrow_only.selectExpr("item", "1")
    )
    return counts.groupBy("item").agg(F.sum("count").alias("neighbours"))


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of 2 to ``max_size`` ``items`` in ``min_support`` or more ``baskets``.

    Only frequent itemsets are extended, one frequent item at a time. (MLlib's FP-growth has no size
    limit and would enumerate every subset of a large recurring basket.) In wide baskets, frequent
    items are paired with a tiled join, and larger itemsets are extended only with items that form
    a frequent pair with their last item.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be 2 or more, not {max_size}")
    frequent_items = LookupTable(
        baskets.item_counts().filter(F.col("baskets") >= min_support).select("item")
    )

    def extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
        extended = itemsets.select("*", F.posexplode("items").alias("at", item_col))
        extended = frequent_items.join(extended, [item_col], "left_semi", item=item_col)
        return extended.withColumn("items", _later_items()).drop("at")

    narrow, wide = extend_itemsets(baskets.narrow, "item_1"), None
    if baskets.wide is not None:
        pruned = frequent_items.join(baskets.wide.drop("size"), ["item"], "left_semi")
        sizes = pruned.groupBy("basket").agg(F.count("*").alias("size"))
        wide_members = LookupTable(lookup_join(pruned, sizes, ["basket"]))
        wide = _pair_wide_basket_items(
            wide_members.table, wide_members.table, baskets.width
        ).filter("item_a < item_b")
        wide = wide.toDF("basket", "item_1", "item_2")

    item_cols, levels = ["item_1"], []
    for size in range(2, max_size + 1):
        last_col, new_col = item_cols[-1], f"item_{size}"
        if levels:
            narrow = levels[-1].join(narrow, item_cols, "left_semi")
        if levels and wide is not None:
            wide = materialize(levels[-1].join(wide, item_cols, "left_semi"))
            candidates = (
                levels[0]
                .join(wide, [last_col], item_1=last_col, item_2=new_col)
                .drop("baskets")
            )
            wide = wide_members.join(
                candidates, ["basket", new_col], "left_semi", item=new_col
            )
        narrow, item_cols = extend_itemsets(narrow, new_col), [*item_cols, new_col]
        occurrences = (df.select(*item_cols) for df in (narrow, wide) if df is not None)
        counts = (
            reduce(DataFrame.union, occurrences)
            .groupBy(*item_cols)
            .agg(F.count("*").alias("baskets"))
        )
        levels.append(LookupTable(counts.filter(F.col("baskets") >= min_support)))
    itemsets_by_size = (
        level.table.select(F.array(*item_cols[:size]).alias("items"), "baskets")
        for size, level in enumerate(levels, start=2)
    )
    return reduce(DataFrame.union, itemsets_by_size)


def _later_items() -> Column:
    return F.slice("items", F.col("at") + 2, F.size("items"))


def _pair_wide_basket_items(
    probes: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Pair each probe item (``item_a``) with the other members (``item_b``) of its wide ``basket``.

    Callers pass only items that also occur in other baskets. The join is split into tiles of about
    ``width`` by ``width`` items to distribute the work across the cluster.
    """
    num_blocks = F.ceil(F.col("size") / width)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    item = F.col("item")
    left = probes.select(
        "basket",
        item.alias("item_a"),
        block_id.alias("row"),
        all_block_ids.alias("column"),
    )
    right = members.select(
        "basket",
        item.alias("item_b"),
        all_block_ids.alias("row"),
        block_id.alias("column"),
    )
    pairs = left.join(right.hint("shuffle_hash"), ["basket", "row", "column"])
    return pairs.filter(F.col("item_a") != F.col("item_b")).select(
        "basket", "item_a", "item_b"
    )
