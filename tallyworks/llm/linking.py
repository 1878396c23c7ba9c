"""Find similarity edges within groups of any size, without materializing all pairs.

Each member is first compared with its group's pivot. Members similar to the pivot ("near") are
connected through it and need no pairwise comparison, so a group of near-duplicates costs one
comparison per member. The remaining ("far") members are compared with every other member in tiles,
each a pair of size-bounded blocks. A tile emits only a spanning forest of its similar pairs. No
member is skipped, and no task holds more than two blocks in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.superminhash import ShingleSets
from tallyworks.llm.tasks import map_batches
from tallyworks.llm.words import binary_to_runs, chunks, is_run_start, run_ids
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

# Memory overhead per block member, on top of its summary: one row of the tile's matrix.
_MEMBER_BYTES = 4096
_CHUNK_BYTES = 2**20
_MATRIX_CELLS = 2**21
_LINKS_PER_BATCH = 10_000


class SimilarityMeasure(Protocol):
    """Interface for deciding which group members are similar."""

    def against_pivots(
        self, payloads: pa.Array, pivots: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of payloads similar to their pivots, and the summaries for ``matrix``."""

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix marking the similar pairs of left and right summaries."""


@dataclass(frozen=True)
class SignatureAgreement:
    """Matches signatures (one byte per slot) that agree in at least ``min_slots`` slots."""

    min_slots: int

    def against_pivots(
        self, payloads: pa.Array, pivots: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        matches = binary_to_runs(payloads, "u1")[0] == binary_to_runs(pivots, "u1")[0]
        return (
            matches.reshape(len(payloads), -1).sum(axis=1) >= self.min_slots,
            payloads,
        )

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(left), np.uint8).reshape(len(left), 1, -1)
        columns = np.frombuffer(b"".join(right), np.uint8).reshape(len(right), -1)
        step = max(1, _MATRIX_CELLS // columns.size)
        match_counts = [
            (rows[start : start + step] == columns).sum(axis=2, dtype=np.uint16)
            for start in range(0, len(rows), step)
        ]
        return np.concatenate(match_counts) >= self.min_slots


@dataclass(frozen=True)
class ShingleJaccard:
    """Matches texts whose full shingle sets have a Jaccard index of at least ``similarity``.

    A summary is a set's size followed by its symmetric difference from the pivot's set. Two such
    differences have the same symmetric difference as the original sets, but are much smaller.
    """

    similarity: Fraction
    width: int

    def against_pivots(
        self, payloads: pa.Array, pivots: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        sets = ShingleSets.of(payloads, self.width)
        pivots = pivots.dictionary_encode()
        pivot_sets = ShingleSets.of(pivots.dictionary, self.width).each()
        is_near, summaries = [], []
        for shingles, pivot in zip(sets.each(), pivots.indices.to_numpy()):
            difference = np.setxor1d(shingles, pivot_sets[pivot], assume_unique=True)
            is_near.append(
                self._is_near(len(shingles) + len(pivot_sets[pivot]), len(difference))
            )
            summaries.append(np.uint64(len(shingles)).tobytes() + difference.tobytes())
        return np.array(is_near), pa.array(summaries, pa.binary())

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        sides = [
            [np.frombuffer(summary, np.uint64) for summary in side]
            for side in (left, right)
        ]
        sizes = [[int(summary[0]) for summary in side] for side in sides]
        differences = [[summary[1:] for summary in side] for side in sides]
        lengths = [[len(difference) for difference in side] for side in differences]
        sym_diff_sizes = np.add.outer(*lengths) - 2 * _intersection_sizes(*differences)
        return self._is_near(np.add.outer(*sizes), sym_diff_sizes)

    def _is_near(self, size_sum, sym_diff_size):
        """Test the threshold. Intersection and union are ``(size_sum -/+ sym_diff_size) / 2``."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return denominator * (size_sum - sym_diff_size) >= numerator * (
            size_sum + sym_diff_size
        )


def find_similarity_edges(
    members: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    block_bytes: int,
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting the similar members of each group.

    The edges yield the same connected components as the full set of similar pairs within groups.
    ``members`` has columns (``group``, ``node``, ``pivot``), and ``payloads`` has one
    (``node``, ``payload``) row per node. Adaptive query execution handles skewed join keys.
    """

    def compare_to_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES, "payload"):
            is_near, summaries = measure.against_pivots(
                chunk["payload"], chunk["pivot_payload"]
            )
            key_columns = {name: chunk[name] for name in ("group", "node", "pivot")}
            yield pa.record_batch(
                {**key_columns, "near": is_near, "summary": summaries}
            )

    def emit_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        tiles = groupby(rows, key=lambda row: row[:3])
        edges = (
            edge
            for key, tile in tiles
            for edge in _find_tile_edges(*key[1:], tile, measure)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch).T), names=["source", "target"]
            )

    pivot_pairs = members.filter("node != pivot").join(payloads, "node")
    pivot_pairs = pivot_pairs.join(payloads.toDF("pivot", "pivot_payload"), "pivot")
    schema = "group long, node long, pivot long, near boolean, summary binary"
    comparisons = materialize(map_batches(pivot_pairs, compare_to_pivots, schema))
    pivot_edges = comparisons.filter("near").selectExpr(
        "node AS source", "pivot AS target"
    )
    return pivot_edges.union(
        map_batches(
            _assign_tiles(comparisons, block_bytes),
            emit_tile_edges,
            "source long, target long",
        )
    )


def _assign_tiles(comparisons: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each member to every tile that includes its block. Far blocks are numbered first.

    Each tile is sorted by node so that a retried task emits the same spanning forest.
    """
    block_fraction = (F.octet_length("summary") + _MEMBER_BYTES) / block_bytes
    is_near = F.col("near")
    far_blocks = F.col("far_blocks")
    near_blocks = F.col("near_blocks")
    unresolved_groups = materialize(
        comparisons.groupBy("group")
        .agg(
            F.ceil(F.sum(F.when(~is_near, block_fraction).otherwise(0))).alias(
                "far_blocks"
            ),
            F.ceil(F.sum(F.when(is_near, block_fraction).otherwise(0))).alias(
                "near_blocks"
            ),
            F.count("*").alias("members"),
        )
        .filter("far_blocks > 0 AND members > 1")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_near, far_blocks + F.pmod(node_hash, near_blocks)).otherwise(
        F.pmod(node_hash, far_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), far_blocks + F.when(is_near, 0).otherwise(near_blocks) - 1
    )
    replicated = comparisons.join(unresolved_groups, "group").select(
        "group",
        block.alias("block"),
        "node",
        "summary",
        F.explode(partner_blocks).alias("partner"),
    )
    tile_key = ["group", "low", "high"]
    return (
        replicated.withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .select(*tile_key, "block", "node", "summary")
        .repartition(get_shuffle_partitions(comparisons.sparkSession), *tile_key)
        .sortWithinPartitions(*tile_key, "node")
    )


def _find_tile_edges(
    low: int, high: int, rows: Iterator[tuple], measure: SimilarityMeasure
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar pairs between blocks ``low`` and ``high``."""
    blocks = {low: {}, high: {}}
    for *_, block, node, summary in rows:
        blocks[block][node] = summary
    left, right = blocks[low], blocks[high]
    nodes = [node for block in blocks.values() for node in block]
    if left and right and len(nodes) > 1:
        sources, targets = measure.matrix(
            list(left.values()), list(right.values())
        ).nonzero()
        roots = _union_find(len(nodes), sources, targets + len(nodes) - len(right))
        yield from (
            (nodes[i], nodes[root]) for i, root in enumerate(roots) if i != root
        )


def _union_find(num_nodes: int, sources: np.ndarray, targets: np.ndarray) -> list[int]:
    """Return each node's root, alternating vectorized unions with path compression."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots.tolist()


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Multiplies indicator matrices of the elements present on both sides, in column chunks. An
    element in exactly one set per side increments a single cell, so it needs no column.
    """
    sets = [*left, *right]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = run_ids(np.array([len(values) for values in sets]))[order]
    starts = np.flatnonzero(is_run_start(elements[order]))
    counts = np.diff(starts, append=len(elements))
    on_both_sides = (set_ids[starts] < len(left)) & (
        set_ids[starts + counts - 1] >= len(left)
    )

    sizes = np.zeros((len(left), len(right)), np.int64)
    pair_starts = starts[on_both_sides & (counts == 2)]
    np.add.at(sizes, (set_ids[pair_starts], set_ids[pair_starts + 1] - len(left)), 1)

    is_common = on_both_sides & (counts > 2)
    set_ids = set_ids[np.repeat(is_common, counts)]
    columns = run_ids(counts[is_common])
    width = max(1, min(_MATRIX_CELLS // len(sets), is_common.sum()))
    for start in range(0, is_common.sum(), width):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + width]))
        indicators = np.zeros((len(sets), width), np.float32)
        indicators[set_ids[chunk_slice], columns[chunk_slice] - start] = 1
        sizes += (indicators[: len(left)] @ indicators[len(left) :].T).astype(np.int64)
    return sizes
