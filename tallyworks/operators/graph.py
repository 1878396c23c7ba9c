"""Connected components and shortest distances in large undirected graphs with high-degree nodes.

Every iteration is written to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable
from tallyworks.workspace import materialize, create_scratch_folder


def connected_components(edges: DataFrame, batches_per_block: int = 100) -> DataFrame:
    """Label each ``node`` of the edges (``source``, ``target``) with its ``component``'s root node.

    The graph is contracted until no edges remain. In each pass, tasks merge the connected nodes
    within a block of edges into the node with the lowest hash, using a new seed per pass. This
    removes a constant fraction of the nodes on average, even along chains, so the number of passes
    is logarithmic (randomised contraction; Bögeholz, Brand and Todor, 2020). A block is at most
    ``batches_per_block`` Arrow batches, and a high-degree node's edges may span many blocks. Once
    the remaining edges fit in one block, they are no longer shuffled.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    bidirectional_sql = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    edges = edges.selectExpr(bidirectional_sql)
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    levels, fits_one_block = [], False
    for seed in count():
        hashes = [
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
            for endpoint in ("source", "target")
        ]
        blocks = edges.hint("rebalance", "source").sortWithinPartitions(
            "source", "target"
        )
        if fits_one_block:
            blocks = edges.coalesce(1)
        local_roots = blocks.select("source", "target", *hashes).mapInArrow(
            _make_block_merger(batches_per_block),
            f"node {node_type}, root {node_type}, own boolean",
        )
        # A node has at most one root per block. Prefer one from a block with its outgoing edges.
        parent = F.coalesce(F.min(F.when(F.col("own"), F.col("root"))), F.min("root"))
        level = materialize(
            local_roots.groupBy("node").agg(
                parent.alias("parent"), F.collect_set("root").alias("roots")
            )
        )
        levels.append(level.select("node", F.col("parent").alias("component")))
        edges = level.selectExpr("parent AS source", "explode(roots) AS target")
        edges = edges.filter(F.col("source") != F.col("target"))
        if not (num_edges := edges.count()):
            return reduce(_propagate_labels, reversed(levels))
        fits_one_block = num_edges <= batches_per_block * batch_size


def _propagate_labels(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Assign each node in ``lower`` the final label of its parent in ``upper``."""
    final_labels = upper.select(
        F.col("node").alias("component"), F.col("component").alias("final")
    )
    labelled = lower.join(final_labels, "component", "left")
    return labelled.select("node", F.coalesce("final", "component").alias("component"))


def _make_block_merger(batches_per_block: int) -> Callable:
    """Return a ``mapInArrow`` function that finds each node's component root per block of edges."""

    def merge_block(block: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(block["source"].chunks + block["target"].chunks)
        endpoints = endpoints.combine_chunks().dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([block["source_hash"], block["target_hash"]])
        hash_order = np.argsort(hashes, kind="stable")
        nodes = endpoints.dictionary.take(hash_order)
        sources, targets = np.argsort(hash_order)[codes].reshape(2, -1)

        parents = np.arange(len(nodes))
        while not np.array_equal(
            source_roots := parents[sources], target_roots := parents[targets]
        ):
            np.minimum.at(
                parents,
                np.maximum(source_roots, target_roots),
                np.minimum(source_roots, target_roots),
            )
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
        is_source = np.bincount(sources, minlength=len(nodes)) > 0
        return pa.record_batch(
            {"node": nodes, "root": nodes.take(parents), "own": is_source}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            yield merge_block(pa.Table.from_batches(block))

    return merge_blocks


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over members connected by a shared group.

    ``memberships`` holds distinct (``member``, ``group``) rows and ``sources`` distinct members.
    Every reachable member gets its minimum ``hops`` and the lowest ``origin`` at that distance.
    Each hop goes through the group itself, so member pairs are never enumerated.

    Each hop visits all groups of its frontier and removes their rows from the graph, so later hops
    read only unvisited groups. The levels are written as partitions of one table.
    """
    spark = memberships.sparkSession
    levels_dir = create_scratch_folder(spark, "levels")
    reached = sources.selectExpr("member", "member AS origin")
    min_origin = F.min("origin").alias("origin")
    for hops in count():
        reached.write.parquet(level_path := f"{levels_dir}/hops={hops}")
        frontier = LookupTable(
            spark.read.schema(reached.schema).parquet(level_path), stored=True
        )
        if not frontier.count:
            return spark.read.parquet(levels_dir).selectExpr(
                "member", "int(hops) AS hops", "origin"
            )
        groups = LookupTable(
            frontier.join(memberships, ["member"]).groupBy("group").agg(min_origin)
        )
        labelled = materialize(groups.join(memberships, ["group"], "left"))
        reached = (
            labelled.filter(F.isnotnull("origin")).groupBy("member").agg(min_origin)
        )
        reached = frontier.join(reached, ["member"], "left_anti")
        memberships = labelled.filter(F.isnull("origin")).drop("origin")
