"""Tests for the sharded bigram models against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.bigrams import serialize_arrays, deserialize_arrays
from tallyworks.llm.cross_entropy import BigramConfig, cross_entropy_difference
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

END, UNKNOWN = object(), object()


def reference_scores(rows, config: BigramConfig) -> list[tuple]:
    doc_words = [
        [word.encode().lower() for word in split_words(text)] for _, text, _ in rows
    ]
    target_mask = [source == "target" for *_, source in rows]
    target_counts = Counter(
        word
        for words, is_target in zip(doc_words, target_mask)
        if is_target
        for word in words
    )
    vocab = {word for word, count in target_counts.items() if count >= config.min_count}
    doc_bigrams = [
        list(pairwise([END, *(w if w in vocab else UNKNOWN for w in words), END]))
        for words in doc_words
    ]

    sums = defaultdict(lambda: np.zeros(3))
    for model_index, mask in enumerate([target_mask, [True] * len(rows)], start=1):
        bigram_counts = Counter(
            pair
            for bigrams, in_model in zip(doc_bigrams, mask)
            if in_model
            for pair in bigrams
        )
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        total = bigram_counts.total()
        for (doc_id, *_), bigrams, in_model in zip(rows, doc_bigrams, mask):
            sums[doc_id][0] += len(bigrams) / 2
            bits = []
            for prev_token, token in bigrams:
                unigram_prob = (unigram_counts[token] - in_model + 1) / (
                    total - in_model + len(vocab) + 2
                )
                smoothed_count = (
                    bigram_counts[prev_token, token]
                    - in_model
                    + config.prior * unigram_prob
                )
                bits.append(
                    -math.log2(
                        smoothed_count
                        / (unigram_counts[prev_token] - in_model + config.prior)
                    )
                )
            sums[doc_id][model_index] += math.fsum(bits)
    return [
        (n, int(size), a / size, b / size, (a - b) / size)
        for n, (size, a, b) in sums.items()
    ]


@pytest.mark.parametrize(
    "models",
    [
        BigramConfig(),
        BigramConfig(prior=3.0, shard_size=100),
        BigramConfig(min_count=300, prior=3.0, shard_size=100),
    ],
    ids=["defaults", "many shards", "many shards and two known words"],
)
def test_scores_match_reference(spark, cluster_like, models):
    rows = [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    rows += [
        (n, random_text(n, 80, 40), "target" if n % 2 else "web") for n in range(-30, 0)
    ]
    rows += [(200, "the THE the of " * 300, "target"), (201, "the of " * 500, "web")]
    docs = with_conflicting_columns(make_documents(spark, rows, partitions=3))
    scores = cross_entropy_difference(docs, F.col("source") == "target", models)
    assert_rows(scores, reference_scores(rows, models))


def test_large_target_vocabulary_has_no_count_collisions(spark, cluster_like):
    texts = [" ".join(f"w{n}" for n in range(start, 70_000, 7)) for start in range(7)]
    rows = [(n, text, "target") for n, text in enumerate(texts * 2)]
    rows += [(20, texts[0], "web"), (21, texts[0].replace("w", "x"), "web")]
    scores = cross_entropy_difference(
        make_documents(spark, rows, 3), F.col("source") == "target"
    )
    assert_rows(scores, reference_scores(rows, BigramConfig()))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "target"), (2, " ", "web"), (3, "", "target")]]
)
def test_handles_corpus_without_words(spark, rows):
    scores = cross_entropy_difference(
        make_documents(spark, rows), F.col("source") == "target"
    )
    assert_rows(scores, reference_scores(rows, BigramConfig()))


def test_unseen_in_domain_documents_score_lowest(spark):
    rows = [
        (n, random_text(n, 100, 50), "target" if n < 30 else None) for n in range(40)
    ]
    rows += [(n, random_text(n, 100, 2_000), None) for n in range(40, 100)]
    scores = cross_entropy_difference(
        make_documents(spark, rows), F.isnotnull("source")
    )
    ranked = sorted(
        (row.score, row.doc_id) for row in scores.collect() if row.doc_id >= 30
    )
    assert {doc_id for _, doc_id in ranked[:10]} == set(range(30, 40))


def test_target_model_is_uniform_without_target_rows(spark):
    scores = cross_entropy_difference(
        make_documents(spark, [(1, "a b a"), (2, None)]), F.lit(False)
    )
    assert_rows(
        scores.select("doc_id", "n_tokens", "target_bits"), [(1, 4, 1.0), (2, 1, 1.0)]
    )


def test_array_serialization_round_trips():
    arrays = [[], [0, 0], [255, 256], [-(2**63), 2**63 - 1, -1], list(range(70_000))]
    serialized = serialize_arrays(*(np.array(values, np.int64) for values in arrays))
    assert [values.tolist() for values in deserialize_arrays(serialized)] == arrays
