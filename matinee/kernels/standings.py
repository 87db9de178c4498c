"""Incremental top-k by dot product for each query, updated one range of items at a time."""

from collections.abc import Callable

import numpy as np

from matinee.kernels import arrays
from matinee.kernels.arrays import Columns

TIE_MARGIN = 2e-6
EXACT_SCORES_PER_BATCH = 1 << 11


class TopKTracker:
    """Tracks the exact top-k items of each query.

    Scores are prefiltered in the vectors' native precision, with a margin for rounding error. Only the
    candidates that could enter the top k are rescored in double precision, so the results are exact.
    ``items`` has an ``id``, which breaks ties on ``key``, a ``vector`` and its L2 norm as ``strength``.
    ``banned`` is a sorted array of ``row * number of items + col`` keys to exclude.
    """

    def __init__(
        self,
        queries: np.ndarray,
        items: Columns,
        limits,
        banned,
        floor=-np.inf,
        key: Callable = np.asarray,
    ):
        self.queries = queries
        self.items = items
        self.limits = limits
        self.banned = banned
        self.floor = floor
        self.key = key
        self.reach = vector_norms(queries)
        self.depth = limits + np.bincount(
            banned // len(items.id), minlength=len(limits)
        )
        self.cols = np.zeros((len(limits), limits.max()), np.int64)
        self.scores = np.full(self.cols.shape, floor, float)

    def bar(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum score an item needs to be a top-k candidate for each row."""
        return self.scores[rows, self.limits[rows] - 1] - TIE_MARGIN

    def offer(self, rows: np.ndarray, lo: int, hi: int) -> None:
        """Update the top k of ``rows`` with items ``lo`` to ``hi``.

        ``rows`` must be distinct and must not have been scored against these items before.
        """
        row, col = self._screen(rows, lo, hi)
        if not len(row):
            return
        scores = np.empty(len(row))
        for start in range(0, len(row), EXACT_SCORES_PER_BATCH):
            batch = slice(start, start + EXACT_SCORES_PER_BATCH)
            operands = self.queries[row[batch]].astype(float), self.items.vector[
                col[batch]
            ].astype(float)
            scores[batch] = np.einsum("ij,ij->i", *operands)
        candidates = Columns(row=row, col=col, score=scores)[scores > self.floor]
        merged = Columns.concat(
            [candidates, self.listed(row[arrays.find_runs(row)[0]])]
        )
        merged = merged[arrays.stable_argsort(merged.row)]
        top, ranks = arrays.top_k_per_row(
            merged.row, self.items.id[merged.col], merged.score, self.limits, self.key
        )
        slots = merged.row[top], ranks - 1
        self.cols[slots], self.scores[slots] = merged.col[top], merged.score[top]

    def listed(self, rows: np.ndarray) -> Columns:
        """Return the current top k of ``rows`` as ``(row, col, score, rank)``."""
        idx, slot = np.nonzero(self.scores[rows] > self.floor)
        row = rows[idx]
        return Columns(
            row=row,
            col=self.cols[row, slot],
            score=self.scores[row, slot],
            rank=slot + 1,
        )

    def _screen(
        self, rows: np.ndarray, lo: int, hi: int
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.items.vector[lo:hi]
        upper_bound = self.reach[rows] * self.items.strength[lo:hi].max()
        upcast = upper_bound.max(initial=0) > np.finfo(np.float32).max / 4
        approx = self.queries[rows] @ vectors.T.astype(
            float if upcast else np.result_type(vectors, "f4"), copy=False
        )
        error = upper_bound * (vectors.shape[1] + 2) * np.finfo(approx.dtype).eps
        cutoff = self.bar(rows)
        # A row with fewer than k results has no cutoff yet, so derive one from this range if it has enough items.
        unfilled = np.flatnonzero(
            (cutoff <= self.floor) & (self.depth[rows] <= hi - lo)
        )
        kth_score = np.sort(approx[unfilled])[
            np.arange(len(unfilled)), -self.depth[rows[unfilled]]
        ]
        cutoff[unfilled] = np.maximum(
            cutoff[unfilled], kth_score - error[unfilled] - TIE_MARGIN
        )
        idx, col = np.divmod(
            np.flatnonzero(approx >= (cutoff - error).astype(approx.dtype)[:, None]),
            hi - lo,
        )
        allowed = ~arrays.search_sorted_keys(
            self.banned, rows[idx] * len(self.items.id) + col + lo
        )[0]
        return rows[idx[allowed]], col[allowed] + lo


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector in double precision, without copying the input array."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))
