"""Tests for cover tree invariants, and for vector search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tallyworks.llm.vector_search import quantize, top_matches
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows


def brute_force_top_k(queries, data, k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        matches += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return matches


def make_clustered_vectors(seed: int, size: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (12, dimensions))
    return centres[rng.integers(0, 12, size)] + rng.integers(
        -40, 40, (size, dimensions)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(0, 1_500, 3)
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node in np.arange(len(tree.sizes))[:, None]:
        members = tree.members(node)
        radius = tree.radii[node[0]]
        distances = np.linalg.norm(points[members] - tree.centres[node], axis=1)
        assert distances.max() == pytest.approx(radius)
        if tree.child_counts[node[0]]:
            children = tree.below(node)
            assert list(tree.members(children)) == list(members)
            assert tree.radii[children].max() < radius
            for a, b in combinations(tree.centres[children], 2):
                assert np.linalg.norm(a - b) > tree.radii[children].max()


@pytest.mark.parametrize(
    "points",
    [
        make_clustered_vectors(1, 900, 4),
        np.random.default_rng(2).integers(-99, 99, (700, 32)),
        np.random.default_rng(3).integers(-1, 2, (900, 3)),
        np.random.default_rng(4).integers(2**30 - 3, 2**30, (300, 4)),
        np.zeros((80, 0), np.int64),
        np.ones((3, 2), np.int64),
    ],
    ids=[
        "clustered",
        "scattered",
        "ties",
        "beyond doubles",
        "no components",
        "fewer than k",
    ],
)
def test_dual_tree_search_matches_brute_force(points):
    ids = np.random.default_rng(5).permutation(len(points)) - 20
    search = DualTreeSearch(ids[::7], points[::7], ids, points, k=5)
    matches = [
        (ids[::7][row], rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in np.argwhere(search.scores != NO_SCORE)
    ]
    data = list(zip(ids.tolist(), points.tolist()))
    assert matches == brute_force_top_k(data[::7], data, 5)


def test_search_prunes_most_pairs_of_clustered_vectors():
    points = make_clustered_vectors(6, 6_000, 6)
    ids = np.arange(6_000)
    search = DualTreeSearch(ids[:600], points[:600], ids, points, k=5)
    assert search.evaluated < 0.3 * 600 * 6_000


def test_top_matches_are_exact_with_multiple_blocks_and_edge_case_rows(spark):
    vectors = (np.random.default_rng(7).integers(-9, 9, (150, 3)) / 8).tolist()
    valid_rows = [
        *enumerate(vectors),
        (10, vectors[10]),
        (200, [0.5]),
        (205, []),
        (210, [1.0] * 5),
    ]
    valid_rows += [(n, vectors[0]) for n in range(300, 360)]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [1e30],
    ]
    rows = [
        *valid_rows,
        (None, [1.0]),
        *((500 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantized_df = quantize(with_conflicting_columns(embeddings), scale=4)
    matches_df = top_matches(
        quantized_df.filter("vec_id % 5 = 0"), quantized_df, k=4, block_rows=30
    )
    quantized_rows = [
        (vec_id, tuple(math.floor(4 * x) for x in vector))
        for vec_id, vector in valid_rows
    ]
    assert_rows(
        matches_df,
        brute_force_top_k(
            {row for row in quantized_rows if row[0] % 5 == 0}, quantized_rows, 4
        ),
    )
