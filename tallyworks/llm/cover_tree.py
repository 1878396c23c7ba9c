"""Exact dual-tree maximum inner product search between two blocks of integer vectors.

Both blocks are indexed by cover trees (Beygelzimer, Kakade and Langford, 2006). The search
traverses pairs of nodes and prunes a pair when the covering radii prove that no vector in the data
subtree can improve the results of any query in the query subtree (Curtin and Ram, 2014).
"""

from __future__ import annotations

import math

import numpy as np

from tallyworks.llm.words import is_run_start, run_ranges, run_starts

NO_SCORE = np.iinfo(np.int64).min + 1

_BASE = 1.3
_LEAF_SIZE = 32
_CENTRE_BATCH_SIZE = 128
_MAX_MATRIX_CELLS = 2**20
_ROUNDING_MARGIN = 1 + 1e-9


class CoverTree:
    """A tree of nested balls whose radii shrink by at least a fixed factor per level.

    A node's children cover its points and are separated by more than their own scale. The first
    child shares its parent's centre. Nodes are numbered from 0, the root. Node ``n`` contains the
    ``sizes[n]`` points starting at ``order[starts[n]]``, the first of which is its centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        starts, sizes = [0], [len(points)]
        radii = [np.linalg.norm(points - points[0], axis=1).max()]
        first_child, child_counts = [], []
        for start, size, radius in zip(starts, sizes, radii):
            first_child.append(len(starts))
            if size > _LEAF_SIZE and radius > 0:
                child_starts, child_radii = self._split(
                    self.order[start : start + size], radius
                )
                starts += (start + child_starts).tolist()
                sizes += np.diff(child_starts, append=size).tolist()
                radii += child_radii.tolist()
            child_counts.append(len(starts) - first_child[-1])
        self.starts, self.sizes, self.radii = map(np.array, (starts, sizes, radii))
        self.first_child = np.array(first_child)
        self.child_counts = np.array(child_counts)
        self.centres = points[self.order[self.starts]].astype(float)
        self.norms = np.linalg.norm(self.centres, axis=1)

    def _split(
        self, members: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition ``members`` in place into child balls and return their starts and radii."""
        scale = _BASE ** (math.ceil(math.log(radius / _ROUNDING_MARGIN, _BASE)) - 1)
        offsets = (self.points[members] - self.points[members[0]]).astype(float)
        sq_norms = np.einsum("ij,ij->i", offsets, offsets)
        assignments = np.full(len(members), -1)
        while len(uncovered := np.flatnonzero(assignments < 0)):
            candidates = uncovered[:_CENTRE_BATCH_SIZE]
            dots = offsets[candidates] @ offsets[uncovered].T
            covers = (
                np.add.outer(sq_norms[candidates], sq_norms[uncovered]) - 2 * dots
                <= scale**2
            )
            unassigned = np.ones(len(uncovered), bool)
            for i, in_range in enumerate(covers):
                if unassigned[i]:
                    assignments[uncovered[in_range & unassigned]] = candidates[i]
                    unassigned &= ~in_range
        sort_order = np.argsort(assignments, kind="stable")
        distances = np.linalg.norm(offsets - offsets[assignments], axis=1)[sort_order]
        members[:] = members[sort_order]
        child_starts = np.flatnonzero(is_run_start(assignments[sort_order]))
        return child_starts, np.maximum.reduceat(distances, child_starts)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under ``nodes``, concatenated in node order."""
        return self.order[run_ranges(self.starts[nodes], self.sizes[nodes])]

    def parts(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Return search groups as indices into ``nodes``: one per internal node, one for leaves."""
        is_internal = self.child_counts[nodes] > 0
        leaf_groups = [] if is_internal.all() else [np.flatnonzero(~is_internal)]
        return [*np.flatnonzero(is_internal)[:, None], *leaf_groups]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of an internal node, or ``nodes`` unchanged if they are leaves."""
        num_children = self.child_counts[nodes[0]]
        return (
            self.first_child[nodes[0]] + np.arange(num_children)
            if num_children
            else nodes
        )


class DualTreeSearch:
    """Finds each query's top ``k`` ``scores`` and ``ids``, by descending score then ascending id.

    A query never matches a vector with the same id. Unfilled entries contain ``NO_SCORE``.
    ``evaluated`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ):
        self._query_ids, self._data_ids = query_ids, ids
        self._queries = CoverTree(queries)
        self._data = CoverTree(data)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.evaluated = 0
        # Multiplying doubles is much faster than integers, and exact while sums stay below 2^53.
        max_score = math.prod(
            tree.norms[0] + tree.radii[0] for tree in (self._queries, self._data)
        )
        self._exact_type = float if max_score < 2**52 else np.int64
        root = np.zeros(1, int)
        self._visit(root, root)

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Search all query and data subtree pairs, highest-scoring data centres first."""
        queries, data = self._queries, self._data
        for rows in queries.parts(query_nodes):
            group = query_nodes[rows]
            priority = data.centres[data_nodes] @ queries.centres[group].mean(axis=0)
            for columns in sorted(
                data.parts(data_nodes), key=lambda part: -priority[part].max()
            ):
                batch_size = max(1, _MAX_MATRIX_CELLS // len(group))
                for start in range(0, len(columns), batch_size):
                    self._descend(
                        group, data_nodes[columns[start : start + batch_size]]
                    )

    def _descend(self, group: np.ndarray, candidates: np.ndarray) -> None:
        """Expand or score node pairs whose upper bound reaches their queries' lowest kth score."""
        queries, data = self._queries, self._data
        norms = queries.norms[group], data.norms[candidates]
        norm_bounds = np.outer(
            norms[0] + queries.radii[group], norms[1] + data.radii[candidates]
        )
        upper_bounds = queries.centres[group] @ data.centres[candidates].T
        upper_bounds += norm_bounds * _ROUNDING_MARGIN - np.outer(*norms)
        kth_scores = self.scores[queries.members(group), -1]
        min_kth_scores = np.minimum.reduceat(
            kth_scores, run_starts(queries.sizes[group])
        )
        unpruned = upper_bounds >= min_kth_scores[:, None]
        group = group[unpruned.any(axis=1)]
        candidates = candidates[unpruned.any(axis=0)]
        if not len(group):
            return
        if queries.child_counts[group[0]] or data.child_counts[candidates[0]]:
            self._visit(queries.below(group), data.below(candidates))
            return
        rows = queries.members(group)
        columns = data.members(candidates)
        columns = columns[np.argsort(self._data_ids[columns])]
        batch_size = max(1, _MAX_MATRIX_CELLS // len(rows))
        for start in range(0, len(columns), batch_size):
            self._score(rows, columns[start : start + batch_size])

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Compute exact scores and merge them into the top k. ``columns`` must be sorted by id."""
        left = self._queries.points[rows]
        right = self._data.points[columns]
        scores = (
            left.astype(self._exact_type) @ right.astype(self._exact_type).T
        ).astype(np.int64)
        ids = self._data_ids[columns]
        k = self.scores.shape[1]
        scores[self._query_ids[rows, None] == ids] = NO_SCORE
        self.evaluated += scores.size

        top_scores = [self.scores[rows]]
        top_ids = [self.ids[rows]]
        row_idx = np.arange(len(rows))
        for _ in range(k):
            best_idx = scores.argmax(axis=1)
            if (scores[row_idx, best_idx] < self.scores[rows, -1]).all():
                break
            top_scores.append(scores[row_idx, best_idx])
            top_ids.append(ids[best_idx])
            scores[row_idx, best_idx] = NO_SCORE
        all_scores = np.column_stack(top_scores)
        all_ids = np.column_stack(top_ids)
        order = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[rows] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(all_ids, order, axis=1)
