"""Similarity-weighted ratings of requested pairs, within one tile of the similarity matrix."""

from collections.abc import Iterator, Sequence

import numpy as np

from matinee.kernels import arrays
from matinee.kernels.arrays import Columns
from matinee.kernels.product import CosineProduct
from matinee.kernels.similarity import nearest

DIVISOR_EPSILON = 1e-9

SimilarityBand = tuple[int, float]
"""``(sign, floor)``: selects the raters with ``sign * similarity > floor``. ``floor`` must be non-negative."""


def compute_band_sums(
    left: Columns, right: Columns, requests: Columns, *, bands: Sequence[SimilarityBand]
) -> Iterator:
    """Yield each request's ids and, per band, its rater count, similarity sum and weighted rating sum."""
    tile = _RequestTile(left, right, requests)
    sums = tile.sums(bands)
    has_raters = sums[:, 0].any(axis=0)
    yield *tile.request_ids(has_raters), *sums.reshape(3 * len(bands), len(has_raters))[
        :, has_raters
    ]


def find_top_raters(
    left: Columns, right: Columns, requests: Columns, *, k: int, floor: float
) -> Iterator:
    """Yield each request's ids and top ``k`` raters by absolute similarity as ``(id, similarity, rating, total)``.

    For the top-ranked rater, ``total`` is the sum of absolute similarities over all of the request's raters
    in this tile. For the others it is 0.
    """
    tile = _RequestTile(left, right, requests)
    totals = abs(tile.sums([(1, floor), (-1, floor)])[:, 1]).sum(axis=0)
    limits = np.full(len(totals), k)
    for raters in tile.listed_raters():
        raters = raters[
            (abs(raters.similarity) > floor) & (tile.hub[raters.request] < 0)
        ]
        top_idx, ranks = arrays.top_k_per_row(
            raters.request, raters.col, abs(raters.similarity), limits
        )
        top = raters[top_idx]
        total = totals[top.request] * (ranks == 1)
        yield *tile.request_ids(top.request), tile.col_ids[
            top.col
        ], top.similarity, top.rating, total
    for hub in np.unique(tile.hub[tile.hub >= 0]):
        hub_requests = np.flatnonzero(tile.hub == hub)
        users = tile.request_ids(hub_requests)[0]
        raters = tile.col_ids[tile.right_hubs.present[hub]]
        operands = left[np.isin(left.id, users)], right[np.isin(right.id, raters)]
        for ids, ranks, rater_ids, _, similarity in nearest(
            *operands, k=k, floor=floor, absolute=True
        ):
            request = hub_requests[np.searchsorted(users, ids)]
            rating = tile.hub_ratings[hub, np.searchsorted(tile.col_ids, rater_ids)]
            yield *tile.request_ids(request), rater_ids, similarity, rating, totals[
                request
            ] * (ranks == 1)


class _RequestTile(CosineProduct):
    """A tile of the similarity matrix, evaluated only for the raters of each requested movie."""

    def __init__(self, left: Columns, right: Columns, requests: Columns):
        self.requested_movies = requests.via
        super().__init__(
            left[arrays.positions(np.unique(requests.id), left.id) >= 0], right
        )
        self.requests = self.indexed(requests, self.row_ids, order_by="id")
        self.hub = arrays.positions(self.hubs, self.requests.via)
        self.own_col = arrays.positions(self.col_ids, self.row_ids)
        self.hub_ratings = np.zeros((len(self.hubs), self.n_cols))
        hub = arrays.positions(self.hubs, self.right.via)
        self.hub_ratings[hub[hub >= 0], self.right.id[hub >= 0]] = self.right.rating[
            hub >= 0
        ]

    def request_ids(self, selector) -> tuple[np.ndarray, np.ndarray]:
        """Return the user and movie ids of the selected requests."""
        return (
            self.row_ids[self.requests.id[selector]],
            self.via_ids[self.requests.via[selector]],
        )

    def listed_raters(self) -> Iterator[Columns]:
        """Yield each request's raters, excluding the requesting user.

        For a hub movie, only raters who share a non-hub movie with the user are included.
        """
        costs = np.bincount(
            self.requests.id, self.fan_out[self.requests.via], self.n_rows
        )
        for lo, hi in self.row_batches(costs):
            pairs = self.pairs(lo, hi)
            batch = np.arange(*np.searchsorted(self.requests.id, [lo, hi]))
            via = self.requests.via[batch]
            entry = arrays.concat_ranges(self.via_starts[via], self.fan_out[via])
            yield self._rate(
                pairs,
                batch.repeat(self.fan_out[via]),
                self.right.id[entry],
                self.right.rating[entry],
            )
            for hub in np.unique(self.hub[batch][self.hub[batch] >= 0]):
                hub_requests = batch[self.hub[batch] == hub]
                is_requested, idx = arrays.search_sorted_keys(
                    self.requests.id[hub_requests], pairs.row
                )
                has_rated = self.right_hubs.present[hub, pairs.col[is_requested]]
                cols = pairs.col[is_requested][has_rated]
                yield self._rate(
                    pairs,
                    hub_requests[idx][has_rated],
                    cols,
                    self.hub_ratings[hub, cols],
                )

    def sums(self, bands: Sequence[SimilarityBand]) -> np.ndarray:
        """Return sums indexed by band, statistic (count, similarity, similarity * rating) and request."""
        sums = np.zeros((len(bands), 3, len(self.hub)))
        hub_totals = _HubSums(self, bands)
        for raters in self.listed_raters():
            for band_sums, (sign, floor) in zip(sums, bands):
                _accumulate_band_sums(
                    band_sums,
                    raters[np.flatnonzero(sign * raters.similarity > floor)],
                    1.0,
                )
            hub_totals.take_back(raters[np.flatnonzero(self.hub[raters.request] >= 0)])
        return sums + hub_totals.sums * (hub_totals.sums[:, :1] > 0)

    def _visited_vias(self) -> np.ndarray:
        requested_vias = arrays.positions(self.via_ids, self.requested_movies)
        return np.append(self.left.via, requested_vias[requested_vias >= 0])

    def _rate(self, pairs: Columns, request_idx, cols, ratings) -> Columns:
        """Return the given raters with their similarity to the requesting user, excluding that user."""
        sums = self.hub_sums(self.requests.id[request_idx], cols)
        found, idx = arrays.search_sorted_keys(self.keys(pairs), self.keys(sums))
        sums.dot[found] = pairs.dot[idx]
        raters = Columns(
            request=request_idx, col=cols, rating=ratings, similarity=self.cosine(sums)
        )
        return raters[cols != self.own_col[sums.row]]


class _HubSums:
    """Band sums over all raters of a hub movie, using hub-only similarity to avoid enumerating user pairs.

    A requesting user's hub vector is factored into ``direction * scale``. Users with the same direction rank
    the raters identically, so they share one sort and one prefix sum, and each needs only a binary search.
    """

    def __init__(self, tile: _RequestTile, bands: Sequence[SimilarityBand]):
        self.tile, self.bands = tile, bands
        self.sums = np.zeros((len(bands), 3, len(tile.hub)))
        max_weight = abs(tile.left_hubs.weight).max(axis=0, initial=0)
        self.direction = tile.left_hubs.weight / np.where(max_weight > 0, max_weight, 1)
        self.scale = max_weight / np.sqrt(tile.row_norm2)
        self.unit = tile.right_hubs.weight / np.sqrt(tile.col_norm2)
        hub_requests = np.flatnonzero(
            (tile.hub >= 0) & (self.scale[tile.requests.id] > 0)
        )
        rows = tile.requests.id[hub_requests]
        hub = tile.hub[hub_requests]
        _, group = arrays.group_identical_rows(
            np.column_stack([hub, self.direction[:, rows].T])
        )
        order = arrays.stable_argsort(group)
        for start, length in zip(*arrays.find_runs(group[order])):
            self._answer(hub_requests[order[start : start + length]])
        own_cols = tile.own_col[rows]
        requesters = Columns(
            request=hub_requests, col=own_cols, rating=tile.hub_ratings[hub, own_cols]
        )
        self.take_back(
            requesters[(own_cols >= 0) & tile.right_hubs.present[hub, own_cols]]
        )

    def take_back(self, raters: Columns) -> None:
        """Subtract the contributions of raters who are counted elsewhere or must be excluded."""
        raters = raters[self.scale[self.tile.requests.id[raters.request]] > 0]
        rows = self.tile.requests.id[raters.request]
        projection = self._project(rows, raters.col)
        raters.similarity = projection * self.scale[rows]
        for band_sums, (sign, floor) in zip(self.sums, self.bands):
            _accumulate_band_sums(
                band_sums,
                raters[np.flatnonzero(sign * projection > floor / self.scale[rows])],
                -1.0,
            )

    def _answer(self, request_idx: np.ndarray) -> None:
        """Compute the sums for a group of requests with the same movie and direction."""
        rows = self.tile.requests.id[request_idx]
        hub = self.tile.hub[request_idx[0]]
        cols = np.flatnonzero(self.tile.right_hubs.present[hub])
        projection = self._project(rows[0], cols)
        order = np.argsort(projection)
        terms = np.stack(
            [
                np.ones(len(cols)),
                projection,
                projection * self.tile.hub_ratings[hub, cols],
            ]
        )[:, order]
        for band_sums, (sign, floor) in zip(self.sums, self.bands):
            sorted_terms = terms[:, ::-sign]
            counts = np.searchsorted(-sign * sorted_terms[1], -floor / self.scale[rows])
            band_sums[:, request_idx] = np.cumsum(sorted_terms, axis=1)[
                :, counts - 1
            ] * (counts > 0)
            band_sums[1:, request_idx] *= self.scale[rows]

    def _project(self, rows, cols) -> np.ndarray:
        return sum(
            (d[rows] * unit[cols] for d, unit in zip(self.direction, self.unit)),
            np.zeros(len(cols)),
        )


def _accumulate_band_sums(band_sums: np.ndarray, raters: Columns, sign: float) -> None:
    np.add.at(band_sums[0], raters.request, sign)
    np.add.at(band_sums[1], raters.request, sign * raters.similarity)
    np.add.at(band_sums[2], raters.request, sign * raters.similarity * raters.rating)
