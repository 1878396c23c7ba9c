"""Tests for SuperMinHash against its definition, and near-duplicate grouping against brute force."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.linking import ShingleJaccard
from tallyworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tallyworks.llm.superminhash import (
    ShingleSets,
    draw_permutation_step,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_near_duplicate(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_groups(rows, threshold: Fraction) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    group_ids = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if group_ids[a] != group_ids[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    expected = []
    for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids):
        member_ids = [
            row[0]
            for row, other in zip(rows, group_ids)
            if other == group_id and row[0] is not None
        ]
        min_doc_id = min(member_ids, default=None)
        expected.append((doc_id, len(shingle_set), min_doc_id, min_doc_id == doc_id))
    return expected


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_set_sizes_match_distinct_shingle_counts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "A b c d e a b c d e",
        random_text(3, 2_000, 3),
    ]
    assert list(ShingleSets.of(pa.array(texts), 5).sizes) == [
        len(shingles(t)) for t in texts
    ]


def test_early_stopping_matches_full_permutation_signatures():
    num_slots = 24
    shingle_sets = ShingleSets.of(
        pa.array([random_text(n, n) for n in (1, 7, 30, 400)]), 5
    )
    for elements, signature in zip(
        shingle_sets.each(), compute_signatures(shingle_sets, num_slots)
    ):
        permutations = np.tile(np.arange(num_slots), (len(elements), 1))
        hash_values = np.zeros(permutations.shape, np.uint64)
        for rank in range(num_slots):
            for row, (swap_index, value) in enumerate(
                zip(*draw_permutation_step(elements, rank, num_slots))
            ):
                permutations[row, [rank, swap_index]] = permutations[
                    row, [swap_index, rank]
                ]
                hash_values[row, permutations[row, rank]] = value
        assert list(signature) == list(hash_values.min(axis=0))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (600, 40)).astype(np.uint64)
    left, right = (
        compute_signatures(ShingleSets(side.ravel(), np.full(600, 30)), 160)
        for side in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


def test_pivot_based_matching_agrees_with_full_set_comparison():
    pivot = random_text(4, 120)
    threshold = Fraction(4, 5)
    texts = [apply_random_edits(pivot, n % 4, n // 2) for n in range(60)]
    metric = ShingleJaccard(threshold, 5)
    shingle_sets = [shingles(text) for text in texts]
    matches_pivot, summaries = metric.against_pivots(
        pa.array(texts), pa.array([pivot] * 60)
    )
    assert list(matches_pivot) == [
        is_near_duplicate(s, shingles(pivot), threshold) for s in shingle_sets
    ]
    matrix = metric.matrix(summaries[:25].to_pylist(), summaries[25:].to_pylist())
    assert matrix.tolist() == [
        [is_near_duplicate(a, b, threshold) for b in shingle_sets[25:]]
        for a in shingle_sets[:25]
    ]


def test_groups_match_brute_force_with_small_blocks(spark, cluster_like):
    base = random_text(5, 90)
    chain = random_text(6, 400).split()
    boundary = random_text(7, 104).split()
    texts = [apply_random_edits(base, n % 4, n) for n in range(70)]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 200, 12)]
    texts += [f"{random_text(8, 80)} {random_text(100 + n, 12)}" for n in range(30)]
    texts += [" ".join(boundary), " ".join(boundary[:89]), " ".join(boundary[16:])]
    texts += [base.upper().replace(" ", "\n\t")] * 20 + [
        "ONE",
        "two words",
        "",
        "école",
        "École",
    ]
    rows = [*edge_case_rows(), (50, random_text(2, 70)), *enumerate(texts, start=1_000)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    groups_df = group_near_duplicates(docs, SimilarityConfig(0.85, block_bytes=50_000))
    assert_rows(groups_df, brute_force_groups(rows, Fraction(85, 100)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(9, 200)
    other_text = random_text(10, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 0)),
        (None, text),
        (4, other_text),
    ]
    rows += [(6, None), (7, None), (None, "alone")]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = [(3, text), (4, other_text), (6, None), (7, None), (None, "alone")]
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        expected
    )
    assert_input_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize(
    "options", [{"similarity": 0}, {"similarity": 1.1}, {"bands": 0}]
)
def test_rejects_invalid_similarity_config(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)
