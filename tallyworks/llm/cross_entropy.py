"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained with the same vocabulary and smoothing: one on the target documents
and a background model on all documents. A document's score is its bits per token under the target
model minus those under the background model, so lower scores mean greater similarity to the target.

The vocabulary and models grow with the corpus, so they are sharded by hash and never collected or
broadcast. Each chunk of texts looks up the ids of its distinct words in the shards, then the counts
of its distinct n-grams (unigrams and bigrams). This limits skew: even the most frequent key adds
only one entry per chunk to its shard. Entries are shuffled as compressed binary payloads (the
``cell`` column) rather than as individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.bigrams import (
    MODELS,
    UNKNOWN,
    NgramCounts,
    TokenizedTexts,
    Vocabulary,
    serialize_arrays,
    deserialize_arrays,
)
from tallyworks.llm.tasks import map_batches
from tallyworks.llm.words import EncodedWords, chunks, mix64, run_sums, split_runs
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import checkpoint

_CHUNK_BYTES = 6 * 2**20
_NULL_ID = -(2**63)
_CHUNK_SCHEMA = "texts binary, words binary, n_words long, target long, background long"
_SHARD_PAYLOAD_SCHEMA = "chunk long, shard long, cell binary"

# Small inputs still get one shard per shuffle partition, up to this limit.
_SMALL_INPUT_SHARDS = 64


@dataclass(frozen=True)
class BigramConfig:
    """Configuration shared by the target and background models.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target. All
    other words are counted as a single unknown token. For ``prior``, see ``Vocabulary.losses``.
    ``shard_size`` is the approximate number of counts a task holds in memory; it does not affect
    the result.
    """

    min_count: int = 2
    prior: float = 500.0
    shard_size: int = 3_000_000


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, config: BigramConfig = BigramConfig()
) -> DataFrame:
    """Compute ``n_tokens``, ``target_bits``, ``background_bits`` and ``score`` per ``doc_id``.

    Bits are averaged per token. Tokens are the words of ``text``, split on ASCII whitespace with
    A-Z lowercased, plus an end marker, so null or empty text has one token. Tokens are scored with
    leave-one-out counts so that a document is not favoured just for being in the target set.

    Null ``in_target`` is treated as false. With no target rows, the target model is uniform. Rows
    with the same id, including null, are scored as one document. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"),
        "text",
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    # Checkpoint the chunks before use because a retried task may chunk its rows differently.
    chunked = map_batches(docs, _split, _CHUNK_SCHEMA).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    chunked = checkpoint(chunked)
    n_words, *totals = chunked.agg(
        *(F.zeroifnull(F.sum(c)) for c in ("n_words", *MODELS))
    ).first()
    min_shards = min(get_shuffle_partitions(docs.sparkSession), _SMALL_INPUT_SHARDS)
    num_word_shards, num_ngram_shards = (
        max(math.ceil(n / config.shard_size), min_shards)
        for n in (n_words, n_words + totals[-1])
    )
    word_ids = checkpoint(
        _assign_word_ids(
            chunked.select("chunk", "words"), num_word_shards, config.min_count
        )
    )
    vocabulary = _summarize_vocabulary(word_ids, num_word_shards, tuple(totals))
    texts = chunked.select("chunk", "texts")
    word_ids = word_ids.drop("known")
    counts = _count_ngrams(texts, word_ids, vocabulary, num_ngram_shards)
    doc_stats = (
        _compute_text_bits(
            texts, word_ids, counts, vocabulary, num_ngram_shards, config.prior
        )
        .groupBy(F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"))
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            *(
                (F.sum(model) / F.sum("n_tokens")).alias(f"{model}_bits")
                for model in MODELS
            ),
        )
    )
    return doc_stats.withColumn(
        "score", F.col("target_bits") - F.col("background_bits")
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with its tokenized texts, word counts and token totals per model."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        words = EncodedWords.of(chunk["text"], lower=True)
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
        hashes = words.hashes().view(np.int64)
        n_tokens = words.counts + 1
        counts = NgramCounts.of(hashes[words.codes], np.repeat(in_target, words.counts))
        key_indices = np.searchsorted(counts.keys, hashes)
        texts = serialize_arrays(
            chunk["doc_id"].to_numpy(),
            in_target,
            words.counts,
            words.codes,
            key_indices,
        )
        row = (
            texts,
            counts.packed(),
            len(counts.keys),
            n_tokens[in_target].sum(),
            n_tokens.sum(),
        )
        yield pa.record_batch(
            [[value] for value in row], ["texts", "words", "n_words", *MODELS]
        )


def _assign_word_ids(words: DataFrame, num_shards: int, min_count: int) -> DataFrame:
    """Return the word ids (``cell``) and shard vocabulary size (``known``) per chunk and shard.

    Ids are interleaved across shards, so no shard needs to know the sizes of the others.
    """

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = NgramCounts.unpacked(row["words"])
                # Range-partition the hashes so that concatenated shard results are in hash order.
                shard_ids = (((counts.keys >> 32) + 2**31) * num_shards) >> 32
                yield from _split_counts_by_shard(
                    row["chunk"], counts, shard_ids
                ).to_batches()

    def assign_ids(payloads: pa.Table) -> pa.Table:
        merged = _merge_counts(payloads)
        in_vocab = merged.counts[0] >= min_count
        word_ids = (
            (np.cumsum(in_vocab) - 1) * num_shards
            + payloads["shard"][0].as_py()
            + UNKNOWN
            + 1
        )
        results = _lookup_key_values(
            payloads, merged.keys, np.where(in_vocab, word_ids, UNKNOWN)
        )
        return results.append_column(
            "known", pa.array(np.full(len(payloads), in_vocab.sum()))
        )

    payloads = map_batches(words, partition_words, _SHARD_PAYLOAD_SCHEMA)
    return payloads.groupBy("shard").applyInArrow(
        assign_ids, f"{_SHARD_PAYLOAD_SCHEMA}, known long"
    )


def _summarize_vocabulary(
    word_ids: DataFrame, num_shards: int, token_totals: tuple[int, ...]
) -> Vocabulary:
    """Compute the vocabulary size and id range without collecting the words."""
    sizes = word_ids.select("shard", "known").distinct()
    total_size, max_size = sizes.agg(
        F.zeroifnull(F.sum("known")), F.zeroifnull(F.max("known"))
    ).first()
    return Vocabulary(
        total_size + UNKNOWN + 1, max_size * num_shards + UNKNOWN + 1, token_totals
    )


def _count_ngrams(
    texts: DataFrame, word_ids: DataFrame, vocabulary: Vocabulary, num_shards: int
) -> DataFrame:
    """Return each model's global counts of a chunk's n-grams, one payload per chunk and shard."""

    def partition_ngrams(chunk: pa.Table, id_payloads: pa.Table) -> pa.Table:
        chunk_texts, tokens = _resolve_token_ids(chunk, id_payloads)
        counts = NgramCounts.of(
            vocabulary.grams(tokens), np.tile(chunk_texts.marks(), 2)
        )
        return _split_counts_by_shard(
            chunk["chunk"][0].as_py(),
            counts,
            _assign_ngram_shards(counts.keys, num_shards),
        )

    def aggregate_counts(payloads: pa.Table) -> pa.Table:
        merged = _merge_counts(payloads)
        return _lookup_key_values(payloads, merged.keys, *merged.counts)

    payloads = (
        texts.groupBy("chunk")
        .cogroup(word_ids.groupBy("chunk"))
        .applyInArrow(partition_ngrams, _SHARD_PAYLOAD_SCHEMA)
    )
    return payloads.groupBy("shard").applyInArrow(
        aggregate_counts, _SHARD_PAYLOAD_SCHEMA
    )


def _compute_text_bits(
    texts: DataFrame,
    word_ids: DataFrame,
    counts: DataFrame,
    vocabulary: Vocabulary,
    num_shards: int,
    prior: float,
) -> DataFrame:
    """Compute each text's token count and total bits under each model."""

    def score_chunk(chunk: pa.Table, payloads: pa.Table) -> pa.Table:
        chunk_texts, tokens = _resolve_token_ids(
            chunk, payloads.filter(payloads["of_ids"])
        )
        ngrams, inverse = np.unique(vocabulary.grams(tokens), return_inverse=True)
        ngram_counts = np.empty((len(MODELS), len(ngrams)), np.int64)
        shard_order = np.argsort(
            _assign_ngram_shards(ngrams, num_shards), kind="stable"
        )
        ngram_counts[:, shard_order] = _concat_shard_results(
            payloads.filter(pc.invert(payloads["of_ids"])), len(MODELS)
        )
        lengths = chunk_texts.lengths + 1
        bits = [
            run_sums(
                vocabulary.losses(
                    model, ngram_counts[model][inverse], in_training, prior
                ),
                lengths,
            )
            for model, in_training in enumerate([chunk_texts.marks(), 1])
        ]
        return pa.table(
            [chunk_texts.doc_ids, lengths, *bits], ["doc_id", "n_tokens", *MODELS]
        )

    lookups = word_ids.withColumn("of_ids", F.lit(True)).union(
        counts.withColumn("of_ids", F.lit(False))
    )
    cogrouped = texts.groupBy("chunk").cogroup(lookups.groupBy("chunk"))
    return cogrouped.applyInArrow(
        score_chunk, "doc_id long, n_tokens long, target double, background double"
    )


def _resolve_token_ids(
    chunk: pa.Table, id_payloads: pa.Table
) -> tuple[TokenizedTexts, np.ndarray]:
    """Deserialize a chunk's texts and resolve their token ids from the shard lookup results."""
    texts = TokenizedTexts(*deserialize_arrays(chunk["texts"][0].as_py()))
    return texts, texts.tokens(*_concat_shard_results(id_payloads, 1))


def _assign_ngram_shards(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    return (mix64(ngrams.astype(np.uint64)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )


def _split_counts_by_shard(
    chunk_id: int, counts: NgramCounts, shard_ids: np.ndarray
) -> pa.Table:
    """Split a chunk's counts into one payload per shard, given the shard id of each key."""
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes)
    indices_by_shard = split_runs(
        np.argsort(shard_ids, kind="stable"), sizes[nonempty_shards]
    )
    payloads = [
        NgramCounts(counts.keys[idx], counts.counts[:, idx]).packed()
        for idx in indices_by_shard
    ]
    chunk_ids = np.full(len(nonempty_shards), chunk_id)
    return pa.table(
        {
            "chunk": chunk_ids,
            "shard": nonempty_shards,
            "cell": pa.array(payloads, pa.binary()),
        }
    )


def _merge_counts(payloads: pa.Table) -> NgramCounts:
    return NgramCounts.total(
        NgramCounts.unpacked(payload.as_py()) for payload in payloads["cell"]
    )


def _lookup_key_values(
    payloads: pa.Table, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Replace each counts payload with its keys' ``values``, which are aligned with ``keys``."""
    key_indices = (
        np.searchsorted(keys, NgramCounts.unpacked(payload.as_py()).keys)
        for payload in payloads["cell"]
    )
    results = [
        serialize_arrays(*(column[idx] for column in values)) for idx in key_indices
    ]
    return payloads.select(["chunk", "shard"]).append_column(
        "cell", pa.array(results, pa.binary())
    )


def _concat_shard_results(results: pa.Table, values_per_key: int) -> np.ndarray:
    """Concatenate a chunk's lookup results in shard order into ``values_per_key`` rows."""
    arrays = (
        np.stack(deserialize_arrays(payload.as_py()))
        for payload in results.sort_by("shard")["cell"]
    )
    return np.hstack([np.empty((values_per_key, 0), np.int64), *arrays])
