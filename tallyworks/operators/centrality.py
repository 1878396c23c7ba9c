"""Weighted PageRank of items, where an edge's weight is the number of baskets two items share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cooccurrence import Baskets, count_neighbours
from tallyworks.operators.flows import basket_flows
from tallyworks.operators.joins import Join, fits_broadcast, repeated_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import checkpoint, materialize

_CHECKPOINT_INTERVAL = 4


def page_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each co-occurring ``item``.

    Scores sum to 1. The graph is partitioned once and never reshuffled. If the scores of all
    iterations combined fit the broadcast threshold, edges are partitioned by target so that each
    task aggregates locally. Otherwise the scores stay on the executors and are shuffled to the
    basket partitions and back.
    """
    spark = baskets.narrow.sparkSession
    degrees = checkpoint(_compute_weighted_degrees(baskets))
    num_items = degrees.count()
    broadcast = fits_broadcast(
        spark, rows=(num_items + baskets.wide_count) * iterations, columns=2
    )
    edges = _build_edges(baskets)
    if broadcast:
        edges = edges.repartition(get_shuffle_partitions(spark), "item_b")
        edges = edges.sortWithinPartitions("item_a")
    if broadcast or baskets.wide_count:
        edges = materialize(edges)
    narrow_context = (
        _broadcast_edge_join(edges) if broadcast else basket_flows(baskets.narrow)
    )

    initial_score = 1 / max(num_items, 1)
    scores = degrees.withColumn("score", F.lit(initial_score))
    next_score = (1 - damping) * initial_score + damping * F.sum("inflow")
    # With wide baskets an iteration reads the scores three times, so truncate lineage every time.
    checkpoint_interval = 1 if baskets.wide_count else _CHECKPOINT_INTERVAL
    with (
        narrow_context as narrow_join,
        _contribution_join(narrow_join, baskets.wide, broadcast) as propagate,
    ):
        for remaining in reversed(range(iterations)):
            contributions = scores.selectExpr("item", "score / weight AS share")
            scores = propagate(contributions).groupBy("item")
            # Edges are symmetric, so the incoming weights sum to the item's weighted degree.
            scores = scores.agg(
                F.sum("weight").alias("weight"), next_score.alias("score")
            )
            if remaining % checkpoint_interval == 0:
                scores = checkpoint(scores)
    return count_neighbours(baskets, edges).join(scores.drop("weight"), "item")


def _compute_weighted_degrees(baskets: Baskets) -> DataFrame:
    """Return each item's weighted degree as ``weight``: the sum of ``size - 1`` over its baskets."""
    memberships = baskets.members().filter(F.col("size") > 1)
    return memberships.groupBy("item").agg(F.sum(F.col("size") - 1).alias("weight"))


def _build_edges(baskets: Baskets) -> DataFrame:
    """Return weighted edges, in both directions, for every item pair in the narrow baskets."""
    pairs = (
        baskets.narrow_pairs()
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("weight"))
    )
    bidirectional_sql = "stack(2, item_a, item_b, item_b, item_a) AS (item_a, item_b)"
    return pairs.selectExpr(bidirectional_sql, "weight")


@contextmanager
def _broadcast_edge_join(edges: DataFrame) -> Iterator[Join]:
    """Yield a function that propagates item contributions along ``edges`` with a broadcast join."""
    out_edges = edges.withColumnRenamed("item_a", "item")
    with repeated_join(out_edges, ["item"], broadcast=True) as join_edges:
        yield lambda contributions: join_edges(contributions).selectExpr(
            "item_b AS item", "share * weight AS inflow", "weight"
        )


@contextmanager
def _contribution_join(
    narrow_join: Join, wide: DataFrame | None, broadcast: bool
) -> Iterator[Join]:
    """Yield a function that maps each item's ``share`` (score per unit of weight) to inflow rows.

    ``narrow_join`` does this for the narrow baskets. A wide basket acts as a hub node: each of its
    items receives the sum of the basket's contributions minus its own.
    """
    if wide is None:
        yield narrow_join
        return

    with (
        repeated_join(wide, ["item"], broadcast) as join_on_item,
        repeated_join(wide, ["basket"], broadcast) as join_on_basket,
    ):

        def propagate_contributions(contributions: DataFrame) -> DataFrame:
            outgoing = join_on_item(contributions)
            sums = outgoing.groupBy("basket").agg(F.sum("share").alias("inflow"))
            return (
                narrow_join(contributions)
                .unionByName(
                    join_on_basket(sums).selectExpr("item", "inflow", "size AS weight")
                )
                .unionByName(
                    outgoing.selectExpr("item", "-share AS inflow", "-1 AS weight")
                )
            )

        yield propagate_contributions
