"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum
over the partition totals converts these to global offsets, and the second pass splits at multiples
of the sequence length. Tokens are never shuffled, and only the last sequence may be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm.encoding import TextEncoder, WordEncoder
from tallyworks.llm.prefix_sums import with_prefix_sums
from tallyworks.llm.tasks import map_batches
from tallyworks.llm.words import (
    runs_to_binary,
    binary_to_runs,
    chunks,
    run_ids,
    run_ranges,
    run_starts,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize

# Token encoding in the ``ids`` column: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TokenizerConfig:
    """The local ``path`` of a ``tokenizers`` file and the end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently.
    Each distinct word is then encoded only once, which is many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def pack_documents(
    docs: DataFrame, config: TokenizerConfig, seq_length: int = 2048
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows into segments that fill sequences of ``seq_length``.

    Returns one row per segment: ``doc_id``, its ``start`` in the document, its ``length``, its
    ``ids`` (see ``ID_TYPE``), the document's ``doc_tokens``, its ``sequence_id`` and its ``offset``
    in that sequence. Documents are packed in input partition and row order. Tokens are
    materialized between the passes so that a retried task sees the same offsets.

    A null or empty text yields only the end-of-document token, and a long text may span multiple
    sequences. Duplicate rows and rows with a null id are each packed separately. Other columns are
    ignored, and empty input returns no rows.
    """
    if seq_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(config.path).read_text(encoding="utf-8")
    max_token_id = max(
        config.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    storage_dtype = np.min_scalar_type(max_token_id)
    tokens = materialize(
        _tokenize_documents(docs, tokenizer_json, config, storage_dtype)
    )
    partition_totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = with_prefix_sums(
        partition_totals, ["part"], {"part_start": F.col("total")}
    )
    tokens_with_offsets = lookup_join(tokens, partition_offsets, ["part"])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(chunk, storage_dtype, seq_length)
            for chunk in chunks(batches, _CHUNK_BYTES, "ids")
        )

    return map_batches(
        tokens_with_offsets.selectExpr(
            "doc_id", "ids", "part_start + local_start AS position"
        ),
        split_batches,
        """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
           offset long""",
    )


def assemble_sequences(
    segments: DataFrame, seq_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids`` and ``boundaries``.

    A sequence whose token count is a power of two is not padded. Each aggregation group holds at
    most ``seq_length`` segments.
    """
    boundary_fields = ["offset", "length", "doc_id", "start"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    padded = F.rpad(
        ids, seq_length * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_documents(
    docs: DataFrame,
    tokenizer_json: str,
    config: TokenizerConfig,
    storage_dtype: np.dtype,
) -> DataFrame:
    """Return each document's token ``ids``, partition id ``part`` and ``local_start`` within it."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_cls = WordEncoder if config.by_word else TextEncoder

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = None, 0
        for chunk in chunks(batches, _CHUNK_BYTES):
            encoder = encoder or encoder_cls(tokenizer_broadcast.value, storage_dtype)
            ids, counts = encoder.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), config.end_id)
            counts = counts + 1
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": runs_to_binary(ids, counts),
                    "doc_tokens": counts,
                    "local_start": offset + run_starts(counts),
                }
            )
            offset += len(ids)

    schema = "doc_id long, ids binary, doc_tokens long, local_start long"
    tokens = map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize, schema
    )
    return tokens.withColumn("part", F.spark_partition_id())


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, storage_dtype: np.dtype, seq_length: int
) -> pa.RecordBatch:
    """Split documents into segments, given each document's global token offset ``position``."""
    ids, sizes = binary_to_runs(docs["ids"], storage_dtype)
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + sizes
    segment_counts = (doc_ends - 1) // seq_length - doc_starts // seq_length + 1
    doc_idx = run_ids(segment_counts)
    seq_ids = run_ranges(doc_starts // seq_length, segment_counts)
    segment_starts = np.maximum(doc_starts[doc_idx], seq_ids * seq_length)
    segment_lengths = (
        np.minimum(doc_ends[doc_idx], (seq_ids + 1) * seq_length) - segment_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": segment_starts - doc_starts[doc_idx],
            "length": segment_lengths,
            "ids": runs_to_binary(ids.astype(ID_TYPE), segment_lengths),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": seq_ids,
            "offset": segment_starts - seq_ids * seq_length,
        }
    )
