"""Exact top-k search by inner product.

Queries and data are partitioned into blocks of bounded size. A dual-tree search runs on each block
pair, and Spark merges the top matches from all pairs. Neither side is collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.cover_tree import NO_SCORE, DualTreeSearch
from tallyworks.operators.ordering import top_per_group

# Inner products of vectors with squared norms below this limit fit in 64 bits.
_MAX_SQUARED_NORM = 9e18

_BLOCK_PAIR_KEY = ["query_block", "data_block"]


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, as (``vec_id``, ``vector``).

    Drops rows with a null id, a null vector, a null or non-finite component, or components large
    enough to overflow a 64-bit score. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_matches(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller id, and rows
    with the query's own id are excluded. A query with fewer than ``k`` candidates returns them all.
    The result is empty if either input is empty. Shorter vectors are zero-padded. Duplicate data
    rows are separate candidates, while queries are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.selectExpr("vec_id AS query_id", "vector AS query").distinct()
    queries = queries.withColumn("variant", F.xxhash64("query"))
    query_blocks, data_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, data)
    )

    # Hashing in the source partition id spreads duplicate data rows across blocks.
    query_block = _assign_block(F.xxhash64("query_id", "variant"), query_blocks)
    data_block = _assign_block(
        F.xxhash64("vec_id", F.spark_partition_id()), data_blocks
    )
    query_df = queries.withColumn("query_block", query_block)
    query_df = query_df.withColumn("data_block", _explode_block_ids(data_blocks))
    data_df = data.select("vec_id", "vector", data_block.alias("data_block"))
    data_df = data_df.withColumn("query_block", _explode_block_ids(query_blocks))

    def search(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        return _search_blocks(query_rows, data_rows, k)

    cogrouped = query_df.groupBy(*_BLOCK_PAIR_KEY).cogroup(
        data_df.groupBy(*_BLOCK_PAIR_KEY)
    )
    matches = cogrouped.applyInArrow(
        search, "query_id long, variant long, vec_id long, score long"
    )
    top_k = top_per_group(
        matches, ["query_id", "variant"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_block(row_hash: Column, num_blocks: int) -> Column:
    return F.pmod(row_hash, F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_blocks(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    rows = ids = scores = np.zeros(0, np.int64)
    if len(queries) and len(data):
        query_matrix, data_matrix = _to_padded_matrices(
            queries["query"], data["vector"]
        )
        search = DualTreeSearch(
            queries["query_id"].to_numpy(),
            query_matrix,
            data["vec_id"].to_numpy(),
            data_matrix,
            k,
        )
        has_match = search.scores != NO_SCORE
        rows, ids, scores = (
            has_match.nonzero()[0],
            search.ids[has_match],
            search.scores[has_match],
        )
    query_keys = {name: queries[name].take(rows) for name in ("query_id", "variant")}
    return pa.table({**query_keys, "vec_id": ids, "score": scores})


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
