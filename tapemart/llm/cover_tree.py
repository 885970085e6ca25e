"""Cover trees and dual-tree maximum inner product search (MIPS).

Pruning uses the bound from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). For nodes with
centres q and d and covering radii r and s, the inner product of any pair of their points is at most
``q.d + r|d| + s|q| + rs``.
"""

import numpy as np

from tapemart.llm.arrays import runs

NO_SCORE = np.iinfo(np.int64).min

_ROUNDING_TOLERANCE = 1e-9


def score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product between points for each pair of balls, one from each set."""
    norms = np.linalg.norm(centres, axis=1)
    other_norms = np.linalg.norm(other_centres, axis=1)
    max_norm_products = np.outer(norms + radii, other_norms + other_radii) * (
        1 + _ROUNDING_TOLERANCE
    )
    return np.maximum(
        centres @ other_centres.T + max_norm_products - np.outer(norms, other_norms),
        NO_SCORE,
    )


class CoverTree:
    """A cover tree over integer vectors, stored as arrays indexed by node. Node 0 is the root.

    A node's children cover it with balls ``base`` times smaller. The first child shares its parent's centre
    (nesting invariant), and each later child is centred outside the earlier balls (separation invariant).
    A ball with fewer than ``leaf_size`` points is filled with the nearest uncovered points and becomes a leaf,
    so leaves are large enough for efficient matrix multiplication. Radii are computed from the actual points.
    """

    def __init__(
        self, vectors: np.ndarray, leaf_size: int = 64, base: float = 1.3
    ) -> None:
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self._order = np.arange(len(vectors))
        nodes = [(0, self._distances(self._order, 0).max(), 0, len(vectors))]
        child_ranges = []
        for centre, radius, start, size in nodes:
            first_child = len(nodes)
            uncovered = (
                self._order[start : start + size].copy()
                if size > leaf_size and radius > 0
                else ()
            )
            while len(uncovered):
                distances = self._distances(uncovered, centre)
                in_ball = distances <= radius / base
                if in_ball.sum() < leaf_size:
                    in_ball[
                        np.argpartition(distances, min(leaf_size, len(in_ball)) - 1)[
                            :leaf_size
                        ]
                    ] = True
                ball_rows = uncovered[in_ball]
                uncovered = uncovered[~in_ball]
                self._order[start : start + len(ball_rows)] = ball_rows
                nodes.append((centre, distances[in_ball].max(), start, len(ball_rows)))
                start += len(ball_rows)
                centre = (
                    uncovered[distances[~in_ball].argmax()]
                    if len(uncovered)
                    else centre
                )
            child_ranges.append((first_child, len(nodes) - first_child))

        centres, self.radius, self._start, self.size = map(np.array, zip(*nodes))
        self._first_child, self.child_count = map(np.array, zip(*child_ranges))
        self.centre = self.points[centres]

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        offsets = self.points[rows]
        offsets -= self.points[centre]
        return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of the given nodes as one array."""
        return runs(self._first_child[nodes], self.child_count[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices into ``vectors`` of all points under the given nodes."""
        return self._order[runs(self._start[nodes], self.size[nodes])]


class DualTreeSearch:
    """Find the top ``k`` data ``rows`` and their ``scores`` for each query.

    Ties go to the lower row index, and missing results are padded with row -1. Scores below the query's
    ``min_score`` are excluded. A node pair is pruned only when its upper bound is strictly below the lowest
    k-th score in the query node, so ties are preserved. ``scored_pairs`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        min_score: np.ndarray | int = NO_SCORE + 1,
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full(
            (len(queries.vectors), k), np.reshape(min_score, (-1, 1)) - 1
        )
        self.rows = np.full_like(self.scores, -1)
        self.scored_pairs = 0
        self._fits_doubles = (
            np.abs(queries.points).sum(axis=1).max()
            * np.abs(data.points).max(initial=0)
            < 2**52
        )

        stack = [(0, np.array([0]))]
        while stack:
            query_node, frontier = stack.pop()
            frontier = self._descend(query_node, frontier)
            if len(frontier):
                stack += [
                    (child, frontier)
                    for child in queries.children(np.array([query_node]))
                ]

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        query_ball = (
            self._queries.centre[[query_node]],
            self._queries.radius[[query_node]],
        )
        return score_upper_bounds(
            *query_ball, self._data.centre[data_nodes], self._data.radius[data_nodes]
        )[0]

    def _descend(self, query_node: int, frontier: np.ndarray) -> np.ndarray:
        """Prune and expand the data nodes for one query node, and return the frontier for its children.

        An internal query node expands the data nodes with a larger radius than its own. A leaf processes the
        whole frontier best-first in batches of growing size, which raises its k-th scores early.
        """
        query_rows = self._queries.members(np.array([query_node]))
        is_leaf = not self._queries.child_count[query_node]
        batch_size = 1
        while True:
            bounds = self._bounds(query_node, frontier)
            best_first = np.argsort(-bounds)
            frontier = frontier[
                best_first[bounds[best_first] >= self.scores[query_rows, -1].min()]
            ]
            is_internal = self._data.child_count[frontier] > 0
            if is_leaf:
                to_expand = np.arange(len(frontier)) < batch_size
            else:
                to_expand = is_internal & (
                    self._data.radius[frontier] > self._queries.radius[query_node]
                )
            if not to_expand.any():
                return frontier
            if (to_expand & ~is_internal).any():
                self._score(
                    query_rows, self._data.members(frontier[to_expand & ~is_internal])
                )
                batch_size *= 2
            frontier = np.concatenate(
                [frontier[~to_expand], self._data.children(frontier[to_expand])]
            )

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        data_rows, k = np.sort(data_rows), self._k
        self.scored_pairs += len(query_rows) * len(data_rows)
        for chunk in np.array_split(
            query_rows,
            min(len(query_rows), 1 + len(query_rows) * len(data_rows) // 2**20),
        ):
            scores = self._inner_products(chunk, data_rows)
            kth_scores = np.partition(scores, max(len(data_rows) - k, 0), axis=1)[
                :, max(len(data_rows) - k, 0)
            ]
            query_idx, data_idx = np.nonzero(
                scores >= np.maximum(kth_scores, self.scores[chunk, -1])[:, None]
            )
            candidate_queries = np.concatenate(
                [np.repeat(np.arange(len(chunk)), k), query_idx]
            )
            candidate_scores = np.concatenate(
                [self.scores[chunk].ravel(), scores[query_idx, data_idx]]
            )
            candidate_rows = np.concatenate(
                [self.rows[chunk].ravel(), data_rows[data_idx]]
            )
            order = np.lexsort([candidate_rows, ~candidate_scores, candidate_queries])
            top_k = order[
                np.searchsorted(candidate_queries[order], np.arange(len(chunk)))[
                    :, None
                ]
                + np.arange(k)
            ]
            self.scores[chunk], self.rows[chunk] = (
                candidate_scores[top_k],
                candidate_rows[top_k],
            )

    def _inner_products(
        self, query_rows: np.ndarray, data_rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using float64 if every partial sum fits and Python integers otherwise."""
        if self._fits_doubles:
            return (
                self._queries.points[query_rows] @ self._data.points[data_rows].T
            ).astype(np.int64)
        products = (
            self._queries.vectors[query_rows].astype(object)
            @ self._data.vectors[data_rows].astype(object).T
        )
        return np.clip(products, NO_SCORE + 1, -(NO_SCORE + 1)).astype(np.int64)
