"""Exact top-k search over dense vectors, with deduplication of identical vectors and upper-bound pruning."""

from collections.abc import Callable, Iterator

import numpy as np

from matinee.kernels import arrays
from matinee.kernels.arrays import Columns
from matinee.kernels.standings import TIE_MARGIN, TopKTracker, vector_norms

SCORES_PER_BATCH = 1 << 19
MIN_BATCH_ROWS = 32
FIRST_WIDTH = 256
WIDTH_GROWTH = 8
ITEMS_PER_OFFER = 1_024


class ItemIndex:
    """Search index over the items of one tile, numbered by ascending id and grouped by identical ``features``.

    If ``strength`` is given, a row's score for an item is bounded by the row's norm times the item's
    strength (Cauchy-Schwarz). Groups are then scanned in descending order of strength, stopping once no
    remaining group can enter the top k. Scores with the same ``key`` are treated as ties.
    """

    def __init__(
        self,
        features: np.ndarray,
        strength: np.ndarray | None = None,
        key: Callable = arrays.rank_key,
    ):
        self.leaders, self.group = arrays.group_identical_rows(features)
        self.strength, self.key = None, key
        # Batch rows to amortize each pass over the items, but keep the score matrix small relative to the items.
        self.batch_rows = min(MIN_BATCH_ROWS, features.shape[1] // 3)
        if strength is not None:
            order = np.argsort(-strength[self.leaders])
            self.leaders, self.group = (
                self.leaders[order],
                np.argsort(order)[self.group],
            )
            self.strength = strength[self.leaders]
        self.sizes = np.bincount(self.group)
        self.starts = arrays.start_offsets(self.sizes)
        self.members = arrays.stable_argsort(self.group)

    def shortlist(
        self, rows, make_scorer: Callable, limits, banned, floor, norms=None
    ) -> Iterator[Columns]:
        """Yield ``(row, col, score)`` candidates that include each row's top ``limits[row]`` items.

        ``make_scorer(cols)(rows)`` returns a score matrix. Scores at or below ``floor`` are excluded, as are
        the pairs in ``banned``, a sorted array of ``row * number of items + col`` keys. ``norms`` holds the
        row norms used for pruning when the index has a ``strength``.
        """
        n_groups = len(self.leaders)
        pending = rows[np.argsort(limits[rows], kind="stable")]
        width = n_groups if self.strength is None else min(FIRST_WIDTH, n_groups)
        while len(pending) and n_groups:
            score_fn = make_scorer(self.leaders[:width])
            unresolved = []
            for lo, hi in arrays.batch_ranges(
                limits[pending] + width, max(SCORES_PER_BATCH, self.batch_rows * width)
            ):
                batch = pending[lo:hi]
                scores = score_fn(batch)
                cells, n_banned = self._count_banned(batch, banned, width)
                scores.flat[cells[n_banned == self.sizes[cells % width]]] = -np.inf
                cutoff = np.full(len(batch), floor)
                if (max_k := limits[batch].max()) <= width:
                    cutoff = np.maximum(
                        cutoff, np.partition(scores, -max_k)[:, -max_k] - TIE_MARGIN
                    )
                if width < n_groups:
                    needs_wider_scan = (
                        norms[batch] * self.strength[width] * (1 + 1e-9) > cutoff
                    )
                    unresolved.append(batch[needs_wider_scan])
                    cutoff[needs_wider_scan] = np.inf
                selected = np.flatnonzero(scores > cutoff[:, None])
                found, idx = arrays.search_sorted_keys(cells, selected)
                n_skipped = np.zeros_like(selected)
                n_skipped[found] = n_banned[idx]
                matches = Columns(
                    row=batch[selected // width],
                    group=selected % width,
                    score=scores.flat[selected],
                    banned=n_skipped,
                )
                yield self._members(matches, limits, banned)
            pending = np.concatenate([pending[:0], *unresolved])
            width = min(width * WIDTH_GROWTH, n_groups)

    def shortlist_by_dot(
        self, queries: np.ndarray, items: np.ndarray, limits, banned, floor
    ) -> Iterator[Columns]:
        """Like ``shortlist``, but for plain dot products, which are fastest in blocks that fit in the CPU cache."""
        groups = Columns(
            id=self.leaders, vector=items[self.leaders], strength=self.strength
        )
        n_groups = len(self.leaders)
        # Ties between groups are broken by their first id. If that id is banned, another group may
        # rank higher, so reserve an extra slot for it.
        row, col = np.divmod(banned, len(self.group))
        is_banned_leader = (self.leaders[self.group[col]] == col) & (
            self.sizes[self.group[col]] > 1
        )
        slots = limits + np.bincount(row[is_banned_leader], minlength=len(limits))
        size_buckets = np.ceil(np.log2(slots))
        for bucket in np.unique(size_buckets):
            bucket_rows = np.flatnonzero(size_buckets == bucket)
            for lo, hi in arrays.batch_ranges(
                slots[bucket_rows] + ITEMS_PER_OFFER, SCORES_PER_BATCH
            ):
                batch = bucket_rows[lo:hi]
                all_rows = np.arange(hi - lo)
                cells, n_banned = self._count_banned(batch, banned, n_groups)
                excluded = cells[n_banned == self.sizes[cells % n_groups]]
                tracker = TopKTracker(
                    queries[batch], groups, slots[batch], excluded, floor, self.key
                )
                rows = all_rows
                for start in range(0, n_groups, ITEMS_PER_OFFER):
                    rows = rows[
                        tracker.reach[rows] * self.strength[start] * (1 + 1e-9)
                        > tracker.bar(rows)
                    ]
                    if not len(rows):
                        break
                    tracker.offer(rows, start, min(start + ITEMS_PER_OFFER, n_groups))
                top = tracker.listed(all_rows)
                matches = Columns(
                    row=batch[top.row],
                    group=top.col,
                    score=top.score,
                    banned=np.zeros_like(top.col),
                )
                found, idx = arrays.search_sorted_keys(
                    cells, top.row * n_groups + top.col
                )
                matches.banned[found] = n_banned[idx]
                yield self._members(matches, limits, banned)

    def _count_banned(self, batch, banned, width):
        """Return the flat indices of the batch's score matrix cells with banned members, and the count for each."""
        n_items = len(self.group)
        lo, hi = np.searchsorted(banned, [batch * n_items, (batch + 1) * n_items])
        group = self.group[
            banned[arrays.concat_ranges(lo, hi - lo)]
            - (batch * n_items).repeat(hi - lo)
        ]
        cells = (np.arange(len(batch)) * width).repeat(hi - lo) + group
        return np.unique(cells[group < width], return_counts=True)

    def _members(self, matches: Columns, limits, banned) -> Columns:
        """Expand each matched group into just enough items to fill the slots left by higher-scoring groups."""
        matches = matches[np.lexsort((-matches.score, matches.row))]
        offsets = arrays.start_offsets(self.sizes[matches.group] - matches.banned)
        row_start = np.repeat(*arrays.find_runs(matches.row))
        tie_start = np.repeat(*arrays.find_runs(matches.row, self.key(matches.score)))
        free_slots = limits[matches.row] - (offsets[tie_start] - offsets[row_start])
        counts = np.where(
            free_slots > 0,
            np.minimum(free_slots + matches.banned, self.sizes[matches.group]),
            0,
        )
        cols = self.members[arrays.concat_ranges(self.starts[matches.group], counts)]
        expanded = Columns(
            row=matches.row.repeat(counts), col=cols, score=matches.score.repeat(counts)
        )
        return expanded[
            ~arrays.search_sorted_keys(banned, expanded.row * len(self.group) + cols)[0]
        ]


def encode_pair_keys(
    pairs: Columns | None, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Encode ``(id, other_id)`` pairs as the sorted, unique keys that ``ItemIndex.shortlist`` takes as ``banned``."""
    if pairs is None:
        return np.zeros(0, np.int64)
    rows = arrays.positions(row_ids, pairs.id)
    cols = arrays.positions(col_ids, pairs.other_id)
    keys = np.sort((rows * len(col_ids) + cols)[(rows >= 0) & (cols >= 0)])
    return keys[arrays.find_runs(keys)[0]]


def best_matches(
    queries, items, excluded=None, *, cosine: bool, floor: float, rounded: bool = True
) -> Iterator:
    """Yield ``(query id, rank, item id, score)`` for the top items of each query in a tile."""
    if not len(queries.id) or not len(items.id):
        return
    items = items[np.argsort(items.id)]
    limits = np.minimum(queries.list_size.astype(np.int64), len(items.id))
    banned = encode_pair_keys(excluded, queries.id, items.id)
    key = arrays.rank_key if rounded else np.asarray
    if cosine:
        scorer = _make_cosine_scorer(
            queries.vector.astype(float, copy=False),
            items.vector.astype(float, copy=False),
        )
        batches = ItemIndex(items.vector, key=key).shortlist(
            np.arange(len(limits)), scorer, limits, banned, floor
        )
    else:
        index = ItemIndex(items.vector, vector_norms(items.vector), key)
        batches = index.shortlist_by_dot(
            queries.vector, items.vector, limits, banned, floor
        )
    for candidates in batches:
        top, ranks = arrays.top_k_per_row(
            candidates.row, candidates.col, candidates.score, limits, key
        )
        yield queries.id[candidates.row[top]], ranks, items.id[
            candidates.col[top]
        ], candidates.score[top]


def _make_cosine_scorer(
    query_vectors: np.ndarray, item_vectors: np.ndarray
) -> Callable:
    query_norms = np.linalg.norm(query_vectors, axis=1)
    item_norms = np.linalg.norm(item_vectors, axis=1)

    def make_scorer(cols):
        col_vectors = item_vectors[cols].T
        col_norms = item_norms[cols]
        return (
            lambda rows: query_vectors[rows]
            @ col_vectors
            / np.outer(query_norms[rows], col_norms)
        )

    return make_scorer


def top_k_in_clusters(probes, queries, items, excluded, *, k: int) -> Iterator:
    """Like ``best_matches`` by dot product, but each query searches only the clusters listed for it in ``probes``."""
    top_ids = np.zeros((len(queries.id), k), np.int64)
    top_scores = np.full((len(queries.id), k), -np.inf)
    items = items[np.lexsort((items.item, items.id))]
    probes = probes[np.argsort(probes.other_id)]
    banned = Columns(
        row=arrays.positions(queries.id, excluded.id),
        col=arrays.positions(items.item, excluded.item),
    )
    banned = banned[np.argsort(banned.col)]
    probe_rows = arrays.positions(queries.id, probes.id)
    for start, length in zip(*arrays.find_runs(probes.other_id)):
        lo, hi = np.searchsorted(items.id, probes.other_id[start] + np.arange(2))
        cols = np.arange(lo, hi)
        cluster_banned = banned[slice(*np.searchsorted(banned.col, [lo, hi]))]
        for rows in np.array_split(
            probe_rows[start : start + length],
            length * len(cols) // SCORES_PER_BATCH + 1,
        ):
            scores = queries.vector[rows].astype(float) @ items.vector[cols].T.astype(
                float
            )
            idx = arrays.positions(rows, cluster_banned.row)
            scores[idx[idx >= 0], cluster_banned.col[idx >= 0] - lo] = -np.inf
            ids = np.hstack(
                [top_ids[rows], np.broadcast_to(items.item[cols], scores.shape)]
            )
            scores = np.hstack([top_scores[rows], scores])
            top_idx = np.argpartition(-scores, k - 1)[:, :k]
            # argpartition breaks ties at rank k arbitrarily, so sort the affected rows to keep the lowest ids.
            kth_score = np.take_along_axis(scores, top_idx[:, -1:], 1)
            tied_rows = np.flatnonzero(
                ((scores >= kth_score).sum(axis=1) > k) & (kth_score[:, 0] > -np.inf)
            )
            top_idx[tied_rows] = np.lexsort((ids[tied_rows], -scores[tied_rows]))[:, :k]
            top_ids[rows], top_scores[rows] = (
                np.take_along_axis(ids, top_idx, 1)
            ), np.take_along_axis(scores, top_idx, 1)
    order = np.lexsort((top_ids, -top_scores))
    row, slot = np.nonzero(np.take_along_axis(top_scores, order, 1) > -np.inf)
    yield queries.id[row], slot + 1, top_ids[row, order[row, slot]], top_scores[
        row, order[row, slot]
    ]
