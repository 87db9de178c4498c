"""A vantage-point tree (Yianilos, 1993) over one shard of vectors, with batched k-nearest-neighbor search.

The tree is stored implicitly in the order of its points. The first point of a range is its vantage point.
The rest are split recursively into halves inside and outside its ``radius``, down to leaves of at most
``LEAF_SIZE`` points.
"""

import numpy as np

from matinee.kernels import arrays

LEAF_SIZE = 64
ROUNDING = 1e-9


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts the points in tree order, and the radius at each position."""
    order = np.arange(len(points))
    radius = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        lo, hi = stack.pop()
        if hi - lo > LEAF_SIZE:
            node_points = points[order[lo:hi]]
            # An outlying vantage point gives the widest spread of distances. It sorts first, at distance 0.
            distances = _euclidean_distances(
                node_points,
                node_points[_euclidean_distances(node_points, node_points[0]).argmax()],
            )
            by_distance = np.argsort(distances, kind="stable")
            mid = _split_index(lo, hi)
            order[lo:hi], radius[lo] = (
                order[lo:hi][by_distance],
                distances[by_distance[mid - lo]],
            )
            stack += [(lo + 1, mid), (mid, hi)]
    return order, radius


class KnnSearch:
    """Finds the ``k`` nearest neighbors of each query in a tree, excluding points with the query's own id.

    By the triangle inequality, the query's distance to a node's sphere is a lower bound for all points on
    the other side. A subtree is pruned if this bound, times the query's ``factor``, exceeds the current
    k-th nearest distance. A factor of 1 is exact, larger factors prune more, and 0 disables pruning.
    """

    def __init__(self, tree: arrays.Columns, queries: arrays.Columns, k: int):
        self._tree = tree
        self._queries = queries
        self._k = k
        self._distance = np.full((len(queries.id), k), np.inf)
        self._found = np.full((len(queries.id), k), -1)
        self._first_leaf = np.zeros(len(queries.id), np.int64)
        self._tree_norm2, self._query_norm2 = (
            np.square(columns.vector).sum(axis=1) for columns in (tree, queries)
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and distance of every neighbor found."""
        all_queries = np.arange(len(self._queries.id))
        self._descend(0, len(self._tree.id), all_queries)
        self._explore(0, len(self._tree.id), all_queries)
        query_idx, rank = np.nonzero(self._found >= 0)
        return (
            query_idx,
            self._tree.id[self._found[query_idx, rank]],
            self._distance[query_idx, rank],
        )

    def _descend(self, lo: int, hi: int, queries: np.ndarray) -> None:
        """Scan the leaf that each query falls into, to get an initial pruning bound."""
        if hi - lo <= LEAF_SIZE:
            self._first_leaf[queries] = lo
            self._scan(lo, hi, queries)
        elif len(queries):
            is_inside = (
                _euclidean_distances(
                    self._queries.vector[queries], self._tree.vector[lo]
                )
                < self._tree.radius[lo]
            )
            self._descend(lo + 1, _split_index(lo, hi), queries[is_inside])
            self._descend(_split_index(lo, hi), hi, queries[~is_inside])

    def _explore(self, lo: int, hi: int, queries: np.ndarray) -> None:
        if hi - lo <= LEAF_SIZE:
            self._scan(lo, hi, queries[self._first_leaf[queries] != lo])
        elif len(queries):
            distance = _euclidean_distances(
                self._queries.vector[queries], self._tree.vector[lo]
            )
            radius = self._tree.radius[lo]
            self._offer(queries, np.full(len(queries), lo), distance)
            mid = _split_index(lo, hi)
            for subtree, gap in (
                ((lo + 1, mid), distance - radius),
                ((mid, hi), radius - distance),
            ):
                lower_bound = (
                    gap - ROUNDING * (distance + radius)
                ) * self._queries.factor[queries]
                self._explore(
                    *subtree, queries[~(lower_bound > self._distance[queries, -1])]
                )

    def _scan(self, lo: int, hi: int, queries: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact distances for the remaining candidates."""
        vectors = self._queries.vector[queries]
        points = self._tree.vector[lo:hi]
        lower_bound_sq = (1 - ROUNDING) * (
            self._query_norm2[queries, None] + self._tree_norm2[lo:hi]
        ) - 2 * vectors @ points.T
        query_idx, point_idx = np.nonzero(
            ~(lower_bound_sq > self._distance[queries, -1:] ** 2)
        )
        self._offer(
            queries[query_idx],
            lo + point_idx,
            _euclidean_distances(vectors[query_idx], points[point_idx]),
        )

    def _offer(
        self, queries: np.ndarray, points: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge candidates into each query's top-k list, ordered by distance and then by id."""
        is_candidate = (distances <= self._distance[queries, -1]) & (
            self._tree.id[points] != self._queries.id[queries]
        )
        if is_candidate.any():
            affected_queries = np.unique(queries[is_candidate])
            queries = np.append(queries[is_candidate], affected_queries.repeat(self._k))
            points = np.append(points[is_candidate], self._found[affected_queries])
            distances = np.append(
                distances[is_candidate], self._distance[affected_queries]
            )
            order = np.lexsort((self._tree.id[points], distances, points < 0, queries))
            top_k = order[
                arrays.find_runs(queries[order])[0][:, None] + np.arange(self._k)
            ]
            self._found[affected_queries], self._distance[affected_queries] = (
                points[top_k],
                distances[top_k],
            )


def _split_index(lo: int, hi: int) -> int:
    return (lo + 1 + hi) // 2


def _euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - others).sum(axis=1))
