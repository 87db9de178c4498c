"""The sparse matrix product within one tile.

Both sides list entries ``(id, via, weight)``. A left id (a row) and a right id (a column) form a pair
when they share a ``via``. A *hub* is a via that so many ids share, such as a movie that everybody
rated, that listing its pairs would dwarf all other work. Hubs are kept as short dense vectors: they
add their exact share to pairs that meet elsewhere, and pairs that meet only in hubs are searched for
rather than listed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from matinee.kernels import arrays
from matinee.kernels.arrays import Columns
from matinee.kernels.shelf import ItemIndex

PRODUCTS_PER_BATCH = 1 << 18
MAX_HUB_CELLS = 1 << 24

# The cost of one more hub, in products: per id of the tile, and per product still listed.
HUB_COST_PER_ID = 16
HUB_COST_PER_PRODUCT = 0.1


class SparseProduct:
    """Sums over shared vias: ``count`` of them, ``dot`` of both weights and ``mass`` of left weights."""

    def __init__(
        self,
        left: Columns,
        right: Columns,
        row_ids=None,
        col_ids=None,
        hubs: bool = True,
    ):
        self.row_ids = np.sort(pd.unique(left.id)) if row_ids is None else row_ids
        self.col_ids = np.sort(pd.unique(right.id)) if col_ids is None else col_ids
        self.via_ids = pd.unique(right.via)
        self.n_rows, self.n_cols = len(self.row_ids), len(self.col_ids)
        self.left = self.indexed(left, self.row_ids, order_by="id")
        self.right = self.indexed(right, self.col_ids, order_by="via")
        self.via_sizes = np.bincount(self.right.via, minlength=len(self.via_ids))
        self.via_starts = arrays.start_offsets(self.via_sizes)
        self.hubs = self._choose_hubs() if hubs else np.zeros(0, np.int64)
        self.fan_out = self.via_sizes.copy()
        self.fan_out[self.hubs] = 0
        self.left_hubs = self._hub_vectors(self.left, self.n_rows)
        self.right_hubs = self._hub_vectors(self.right, self.n_cols)

    def indexed(self, entries: Columns, ids: np.ndarray, order_by: str) -> Columns:
        """The entries that take part, with ``id`` and ``via`` replaced by their numbers in this tile."""
        numbers = {
            "id": arrays.positions(ids, entries.id),
            "via": arrays.positions(self.via_ids, entries.via),
        }
        known = np.flatnonzero((numbers["id"] >= 0) & (numbers["via"] >= 0))
        return Columns(**vars(entries) | numbers)[
            known[arrays.stable_argsort(numbers[order_by][known])]
        ]

    def row_batches(self, extra_cost=0) -> Iterator[tuple[int, int]]:
        """Ranges of rows whose products fit the processor's cache."""
        costs = (
            np.bincount(self.left.id, self.fan_out[self.left.via], self.n_rows)
            + extra_cost
        )
        return arrays.batch_ranges(costs, PRODUCTS_PER_BATCH)

    def pairs(self, lo: int, hi: int) -> Columns:
        """The full sums of the pairs in rows ``lo`` to ``hi`` that share a via other than a hub."""
        left = self.left[slice(*np.searchsorted(self.left.id, [lo, hi]))]
        fan_out = self.fan_out[left.via]
        partners = arrays.concat_ranges(self.via_starts[left.via], fan_out)
        col_bits = self.n_cols.bit_length()
        keys = ((left.id - lo) << col_bits).repeat(fan_out) | self.right.id[partners]
        order = arrays.stable_argsort(keys)
        keys = keys[order]
        starts, counts = arrays.find_runs(keys)
        pair = np.empty_like(order)
        pair[order] = np.arange(len(starts)).repeat(counts)
        keys = keys[starts]
        weights = left.weight.repeat(fan_out)
        sums = self.hub_sums((keys >> col_bits) + lo, keys & ((1 << col_bits) - 1))
        sums.count += counts
        sums.dot += np.bincount(pair, weights * self.right.weight[partners])
        sums.mass += np.bincount(pair, weights)
        return sums

    def hub_sums(self, rows: np.ndarray, cols: np.ndarray) -> Columns:
        """The hubs' share of the sums of the given pairs."""
        count = np.zeros(len(rows), np.int64)
        dot = np.zeros(len(rows))
        mass = np.zeros(len(rows))
        for hub in range(len(self.hubs)):
            left = self.left_hubs[hub][rows]
            right = self.right_hubs[hub][cols]
            count += left.present & right.present
            dot += left.weight * right.weight
            mass += left.weight * right.present
        return Columns(row=rows, col=cols, count=count, dot=dot, mass=mass)

    def hub_matrix(self, rows: np.ndarray, cols: np.ndarray) -> Columns:
        """As ``hub_sums``, for a few rows against a few columns, as matrices."""
        left = self.left_hubs[:, rows]
        right = self.right_hubs[:, cols]
        present = right.present.astype(float)
        return Columns(
            row=rows[:, None],
            col=cols[None, :],
            count=left.present.T.astype(float) @ present,
            dot=left.weight.T @ right.weight,
            mass=left.weight.T @ present,
        )

    def dense_rows(self) -> Iterator[np.ndarray]:
        """For each row in turn, its ``dot`` and its ``mass`` with every column."""
        hubs = np.stack([self.right_hubs.weight, self.right_hubs.present])
        for lo, hi in self.row_batches():
            pairs = self.pairs(lo, hi)
            for row in range(lo, hi):
                own = pairs[slice(*np.searchsorted(pairs.row, [row, row + 1]))]
                sums = np.einsum("h,shc->sc", self.left_hubs.weight[:, row], hubs)
                sums[:, own.col] = own.dot, own.mass
                yield sums

    def keys(self, pairs: Columns) -> np.ndarray:
        """One integer per pair, ascending in the order in which ``pairs`` returns them."""
        return pairs.row * self.n_cols + pairs.col

    def best(
        self,
        score: Callable,
        limits,
        banned,
        floor,
        shelf: ItemIndex | None,
        reach=None,
    ) -> Iterator[Columns]:
        """Yield each row's best pairs by ``score(sums)``, with their ``score`` and ``rank``.

        The ``shelf`` supplies the best columns among those that share nothing but hubs with a row.
        """

        def scorer(cols):
            return lambda rows: score(self.hub_matrix(rows, cols))

        def ranked(pairs):
            pairs.score = score(pairs)
            eligible = np.flatnonzero(pairs.score > floor)
            top, ranks = arrays.top_k_per_row(
                pairs.row[eligible], pairs.col[eligible], pairs.score[eligible], limits
            )
            return Columns(**vars(pairs[eligible[top]]) | {"rank": ranks})

        for lo, hi in self.row_batches(limits):
            pairs = self.pairs(lo, hi)
            barred = banned[
                slice(*np.searchsorted(banned, [lo * self.n_cols, hi * self.n_cols]))
            ]
            pairs = pairs[
                np.delete(
                    np.arange(len(pairs.row)),
                    arrays.search_sorted_keys(self.keys(pairs), barred)[1],
                )
            ]
            best = ranked(pairs)
            if shelf is not None:
                known = np.sort(
                    np.concatenate([self.keys(pairs), barred]), kind="stable"
                )
                found = shelf.shortlist(
                    np.arange(lo, hi), scorer, limits, known, floor, reach
                )
                merged = Columns.concat(
                    [*(self.hub_sums(part.row, part.col) for part in found), best]
                )
                best = ranked(merged[arrays.stable_argsort(merged.row)])
            yield best

    def _visited_vias(self) -> np.ndarray:
        """A via for each time that its right entries would be gone through."""
        return self.left.via

    def _choose_hubs(self) -> np.ndarray:
        """The busiest vias, as many as make the estimated cost of the tile least."""
        n_ids = self.n_rows + self.n_cols
        work = (
            np.bincount(self._visited_vias(), minlength=len(self.via_ids))
            * self.via_sizes
        )
        busiest = np.argsort(-work)[: MAX_HUB_CELLS // max(n_ids, 1)]
        n_hubs = np.arange(len(busiest) + 1)
        listed = work.sum() - np.append(0, np.cumsum(work[busiest]))
        cost = (
            listed * (1 + HUB_COST_PER_PRODUCT * n_hubs)
            + HUB_COST_PER_ID * n_ids * n_hubs
        )
        return busiest[: np.argmin(cost)]

    def _hub_vectors(self, entries: Columns, n_ids: int) -> Columns:
        shape = (len(self.hubs), n_ids)
        vectors = Columns(weight=np.zeros(shape), present=np.zeros(shape, bool))
        hub = arrays.positions(self.hubs, entries.via)
        at = (hub[hub >= 0], entries.id[hub >= 0])
        vectors.weight[at], vectors.present[at] = entries.weight[hub >= 0], True
        return vectors


class CosineProduct(SparseProduct):
    """A product whose entries also carry ``norm2``, the squared length of their id's whole vector."""

    def __init__(
        self,
        left: Columns,
        right: Columns,
        row_ids=None,
        col_ids=None,
        hubs: bool = True,
    ):
        super().__init__(left, right, row_ids, col_ids, hubs)
        self.row_norm2 = self._norms(self.left, self.n_rows)
        self.col_norm2 = self._norms(self.right, self.n_cols)

    def cosine(self, sums: Columns) -> np.ndarray:
        """The similarity of the pairs; 0 where a vector has no length."""
        return np.clip(
            sums.dot / np.sqrt(self.row_norm2[sums.row] * self.col_norm2[sums.col]),
            -1,
            1,
        )

    @staticmethod
    def _norms(entries: Columns, n_ids: int) -> np.ndarray:
        norm2 = np.zeros(n_ids)
        norm2[entries.id] = entries.norm2
        return np.where(norm2 > 0, norm2, np.inf)


class PairLookup:
    """The sums of chosen pairs only, at the cost of the shorter of each pair's two vectors."""

    def __init__(self, product: SparseProduct):
        self.n_vias = len(product.via_ids)
        self.sides = self._by_id(product.left, product.n_rows), self._by_id(
            product.right, product.n_cols
        )

    def sums(self, rows: np.ndarray, cols: np.ndarray) -> Columns:
        """As ``SparseProduct.pairs``, for the given pairs."""
        (left, right), ids = self.sides, (rows, cols)
        count = np.zeros(len(rows), np.int64)
        dot = np.zeros(len(rows))
        mass = np.zeros(len(rows))
        shorter_side = (left.sizes[rows] > right.sizes[cols]).astype(int)
        for side in (0, 1):
            short = self.sides[side]
            long = self.sides[1 - side]
            chosen = np.flatnonzero(shorter_side == side)
            for lo, hi in arrays.batch_ranges(
                short.sizes[ids[side][chosen]], PRODUCTS_PER_BATCH
            ):
                owners = ids[side][chosen[lo:hi]]
                entry = arrays.concat_ranges(short.starts[owners], short.sizes[owners])
                pair = chosen[lo:hi].repeat(short.sizes[owners])
                found, at = arrays.search_sorted_keys(
                    long.keys, ids[1 - side][pair] * self.n_vias + short.via[entry]
                )
                weights = short.weight[entry[found]], long.weight[at]
                np.add.at(count, pair[found], 1)
                np.add.at(dot, pair[found], weights[0] * weights[1])
                np.add.at(mass, pair[found], weights[side])
        return Columns(row=rows, col=cols, count=count, dot=dot, mass=mass)

    def _by_id(self, entries: Columns, n_ids: int) -> Columns:
        keys = entries.id * self.n_vias + entries.via
        order = arrays.stable_argsort(keys)
        sizes = np.bincount(entries.id, minlength=n_ids)
        via = entries.via[order]
        weight = entries.weight[order]
        return Columns(
            keys=keys[order],
            via=via,
            weight=weight,
            sizes=sizes,
            starts=arrays.start_offsets(sizes),
        )
