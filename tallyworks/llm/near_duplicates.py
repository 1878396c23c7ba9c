"""Near-duplicate detection with SuperMinHash.

1. Sketch each text once, and collapse texts with identical shingle sets into one node.
2. Assign nodes that share a signature band to the same LSH bucket.
3. Within buckets, merge nodes with sufficiently similar full signatures into candidate groups.
4. Within candidate groups, verify edges on the full shingle sets. Only these texts are re-read.
5. Run blockwise union-find over the verified edges to get the duplicate groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import row_as_struct
from tallyworks.llm.linking import (
    ShingleJaccard,
    SignatureAgreement,
    find_similarity_edges,
)
from tallyworks.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    compute_signatures,
)
from tallyworks.llm.tasks import map_batches
from tallyworks.llm.words import runs_to_binary, chunks
from tallyworks.operators.graph import connected_components
from tallyworks.operators.joins import LookupTable, lookup_join
from tallyworks.workspace import materialize

_CHUNK_BYTES = 2**20
_ROW_KEY = ["row_id", "row_digest"]

# False negative probability of the full signature comparison for a pair exactly at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard ``similarity`` of ``shingle_words``-word shingles.

    Signatures have ``bands * band_rows`` slots. With the defaults, the probability that a pair
    shares no band is 3e-6 at similarity 0.8 and 7e-9 at 0.85. ``block_bytes`` limits how much of a
    large bucket a task holds in memory, and does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 4 * 2**20

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the similarity must lie in (0, 1], and all sizes be positive"
            )

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction, e.g. 4/5 for 0.8."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def min_agreement(self) -> int:
        """The number of matching slots that near-duplicates reach with very high probability."""
        p, n = self.threshold, self.slots
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= _SIGNATURE_MISS_PROBABILITY for probability in cdf)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected
    component) and ``kept`` (whether that is the row's own id). Words are split on ASCII
    whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text shorter than a
    shingle counts as one shingle. A null text or one with no words has none and matches nothing.

    Duplicate rows each get an output row. A row with a null id is matched normally, but is kept
    only if every id in its group is null. Other columns are ignored, and empty input returns no
    rows.
    """
    return _label_duplicates(docs, config).drop(*_ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all columns unchanged.

    Rows with the same id and text are deduplicated to one row.
    """
    label_counts = _label_duplicates(docs, config).groupBy(*_ROW_KEY, "kept").count()
    duplicate_keys = LookupTable(
        label_counts.filter("NOT kept OR count > 1").drop("count")
    )
    kept_duplicates = LookupTable(duplicate_keys.table.filter("kept"), stored=True)
    rows = docs.select(row_as_struct(), *_row_key())
    deduped = duplicate_keys.join(rows, _ROW_KEY, "left_anti")
    if kept_duplicates.count:
        deduped = deduped.unionByName(
            kept_duplicates.join(rows, _ROW_KEY, "left_semi").dropDuplicates(_ROW_KEY)
        )
    return deduped.select("row.*")


def _row_key() -> list[Column]:
    """Return a composite join key that identifies a row even if its id is null or not unique."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.zeroifnull(doc_id).alias("row_id"),
        F.xxhash64(doc_id, "text").alias("row_digest"),
    ]


def _label_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text", *_row_key())
    sketches = materialize(_compute_sketches(docs, config))
    representative = F.first(F.struct(*_ROW_KEY, "signature", "buckets")).alias(
        "example"
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            representative,
        )
        .select("fingerprint", "first_id", "copies", "example.*")
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _verify_candidates(
        docs, nodes, _find_candidate_groups(nodes, config), config
    )

    matched_nodes = materialize(
        nodes.select("node", "fingerprint", "first_id").join(components, "node")
    )
    component_min_ids = matched_nodes.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    fingerprint_min_ids = (
        lookup_join(matched_nodes, component_min_ids, ["component"])
        .select("fingerprint", "smallest")
        .union(nodes.filter("copies > 1").select("fingerprint", "first_id"))
        .groupBy("fingerprint")
        .agg(F.min("smallest").alias("smallest"))
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup_join(sketches, fingerprint_min_ids, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *_ROW_KEY,
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit fingerprint, byte-per-slot signature and buckets."""
    width = config.shingle_words
    slots = config.slots
    bands = config.bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            sets = ShingleSets.of(chunk["text"], width)
            signatures = compute_signatures(sets, slots)
            bucket_offsets = np.arange(len(chunk) + 1, dtype=np.int32) * bands
            buckets = pa.ListArray.from_arrays(
                bucket_offsets, compute_band_keys(signatures, bands).ravel()
            )
            low_bytes = signatures.astype(np.uint8).ravel()
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("doc_id", *_ROW_KEY)},
                    "n_shingles": sets.sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets.each()
                    ],
                    "signature": runs_to_binary(low_bytes, np.full(len(chunk), slots)),
                    "buckets": buckets,
                }
            )

    return map_batches(
        docs,
        sketch_batches,
        """doc_id long, row_id long, row_digest long, n_shingles long, fingerprint binary,
           signature binary, buckets array<long>""",
    )


def _find_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``group``, ``node``, ``pivot``) for every node that has a candidate match.

    A group's pivot is the member with the largest total bucket size. It is the most representative
    text, and so is likely to match the most other members directly.
    """
    entries = nodes.select("node", F.explode("buckets").alias("group"))
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members = materialize(lookup_join(entries, buckets.filter("size > 1"), ["group"]))
    edges = find_similarity_edges(
        members.drop("size"),
        nodes.selectExpr("node", "signature AS payload"),
        SignatureAgreement(config.min_agreement),
        config.block_bytes,
    )
    bucket_size_totals = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = materialize(
        connected_components(edges).join(bucket_size_totals, "node")
    )
    pivots = candidates.groupBy("component").agg(
        F.max(F.struct("company", "node")).alias("best")
    )
    candidates_with_pivots = lookup_join(candidates, pivots, ["component"])
    return candidates_with_pivots.selectExpr(
        "component AS group", "node", "best.node AS pivot"
    )


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates on full shingle sets and return each matched ``node``'s ``component``."""
    candidate_keys = nodes.select("node", *_ROW_KEY).join(
        candidates, "node", "left_semi"
    )
    texts = lookup_join(docs, candidate_keys, _ROW_KEY).selectExpr(
        "node", "text AS payload"
    )
    edges = find_similarity_edges(
        candidates,
        materialize(texts.dropDuplicates(["node"])),
        ShingleJaccard(config.threshold, config.shingle_words),
        config.block_bytes,
    )
    return connected_components(edges)
