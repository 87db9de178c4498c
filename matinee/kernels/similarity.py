"""Kernels over one tile of the similarity matrix: all pairs, top-k neighbors and pairs above a threshold."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np

from matinee.kernels import arrays
from matinee.kernels.arrays import Columns
from matinee.kernels.product import (
    PRODUCTS_PER_BATCH,
    CosineProduct,
    PairLookup,
    SparseProduct,
)
from matinee.kernels.shelf import ItemIndex, encode_pair_keys

PAIRS_PER_PACK = 512


def cosines(left: Columns, right: Columns, *, one_way: bool, floor: float) -> Iterator:
    """Yield ``(id, other id, shared key count, cosine)`` for distinct ids with an absolute cosine above ``floor``."""
    product = CosineProduct(left, right, hubs=False)
    for lo, hi in product.row_batches():
        pairs = product.pairs(lo, hi)
        ids = product.row_ids[pairs.row]
        other_ids = product.col_ids[pairs.col]
        cosine = product.cosine(pairs)
        mask = (ids < other_ids if one_way else ids != other_ids) & (
            abs(cosine) > floor
        )
        yield ids[mask], other_ids[mask], pairs.count[mask], cosine[mask]


def packed_cosines(left: Columns, right: Columns, routes: Columns) -> Iterator:
    """Yield nonzero cosines as ``(id, column, other ids, cosines)``, for each column in the other id's ``routes``."""
    product = CosineProduct(left, right, hubs=False)
    routes = routes[np.argsort(routes.id)]
    route_starts = np.searchsorted(routes.id, product.col_ids)
    n_routes = np.searchsorted(routes.id, product.col_ids, side="right") - route_starts
    n_columns = int(routes.target.max(initial=0)) + 1
    for lo, hi in product.row_batches():
        pairs = product.pairs(lo, hi)
        pairs = Columns(row=pairs.row, col=pairs.col, cosine=product.cosine(pairs))
        pairs = pairs[
            (product.row_ids[pairs.row] != product.col_ids[pairs.col])
            & (abs(pairs.cosine) > 0)
        ]
        for start, stop in arrays.batch_ranges(n_routes[pairs.col], PRODUCTS_PER_BATCH):
            cols = pairs.col[start:stop]
            pair_idx = np.arange(start, stop).repeat(n_routes[cols])
            column = routes.target[
                arrays.concat_ranges(route_starts[cols], n_routes[cols])
            ]
            order = arrays.stable_argsort(pairs.row[pair_idx] * n_columns + column)
            routed = pairs[pair_idx[order]]
            column = column[order]
            starts, sizes = arrays.find_runs(
                routed.row, column, np.arange(len(column)) // PAIRS_PER_PACK
            )
            packs = arrays.to_list_array(
                product.col_ids[routed.col], sizes
            ), arrays.to_list_array(routed.cosine, sizes)
            yield product.row_ids[routed.row[starts]], column[starts], *packs


def admitted_sets(
    left: Columns, right: Columns, *, rules: Sequence[Callable]
) -> Iterator:
    """Yield each id with one list per predicate in ``rules``, holding the other ids whose cosine satisfies it."""
    product = CosineProduct(left, right, hubs=False)
    for lo, hi in product.row_batches():
        pairs = product.pairs(lo, hi)
        other_ids, cosine = product.col_ids[pairs.col], product.cosine(pairs)
        masks = [
            predicate(cosine) & (other_ids != product.row_ids[pairs.row])
            for predicate in rules
        ]
        sizes = [np.bincount(pairs.row[mask] - lo, minlength=hi - lo) for mask in masks]
        has_matches = np.any(sizes, axis=0)
        id_lists = (
            arrays.to_list_array(other_ids[mask], size[has_matches])
            for mask, size in zip(masks, sizes)
        )
        yield product.row_ids[lo:hi][has_matches], *id_lists


def dots(left: Columns, right: Columns) -> Iterator:
    """Yield ``(id, other id, dot product)`` for all pairs that share a join key."""
    product = SparseProduct(left, right, hubs=False)
    for lo, hi in product.row_batches():
        pairs = product.pairs(lo, hi)
        yield product.row_ids[pairs.row], product.col_ids[pairs.col], pairs.dot


def nearest(
    left: Columns, right: Columns, *, k: int, floor: float, absolute: bool = False
) -> Iterator:
    """Yield ``(id, rank, other id, shared key count, cosine)`` for each id's ``k`` nearest neighbors."""
    product = CosineProduct(left, right)

    def score_pairs(sums):
        return abs(product.cosine(sums)) if absolute else product.cosine(sums)

    index = row_norms = None
    if len(product.hubs):
        row_norms = np.linalg.norm(product.left_hubs.weight, axis=0) / np.sqrt(
            product.row_norm2
        )
        col_norms = np.linalg.norm(product.right_hubs.weight, axis=0) / np.sqrt(
            product.col_norm2
        )
        norm2 = np.where(col_norms > 0, product.col_norm2, 0)
        index = ItemIndex(
            np.column_stack([product.right_hubs.weight.T, norm2]), col_norms
        )
    for top in product.best(
        score_pairs,
        np.full(product.n_rows, k),
        _self_pair_keys(product),
        floor,
        index,
        row_norms,
    ):
        yield product.row_ids[top.row], top.rank, product.col_ids[
            top.col
        ], top.count, product.cosine(top)


def links(left: Columns, right: Columns, *, threshold: Fraction) -> Iterator:
    """Yield edges with the same connected components as all pairs with a binary cosine of at least ``threshold``.

    Ids with the same hubs and the same set size are interchangeable. When two such groups are linked by
    hubs alone, their pairs are replaced by one edge between the groups and a star graph within each.
    """
    product = CosineProduct(left, right)

    def meets_threshold(sums):
        size_products = product.row_norm2[sums.row] * product.col_norm2[sums.col]
        return (
            sums.count * float(threshold.denominator)
        ) ** 2 >= size_products * threshold.numerator**2

    for lo, hi in product.row_batches():
        pairs = product.pairs(lo, hi)
        ids = product.row_ids[pairs.row]
        other_ids = product.col_ids[pairs.col]
        mask = meets_threshold(pairs) & (ids < other_ids)
        yield ids[mask], other_ids[mask]
    if not len(product.hubs):
        return
    rows, row_group = arrays.group_identical_rows(
        np.column_stack([product.left_hubs.weight.T, product.row_norm2])
    )
    cols, col_group = arrays.group_identical_rows(
        np.column_stack([product.right_hubs.weight.T, product.col_norm2])
    )
    row_linked = np.zeros(len(rows), bool)
    col_linked = np.zeros(len(cols), bool)
    for lo, hi in arrays.batch_ranges(
        np.full(len(rows), len(cols)), PRODUCTS_PER_BATCH
    ):
        row, col = np.nonzero(meets_threshold(product.hub_matrix(rows[lo:hi], cols)))
        row_linked[row + lo], col_linked[col] = True, True
        yield product.row_ids[rows[row + lo]], product.col_ids[cols[col]]
    for ids, representative, is_linked in (
        (product.row_ids, rows[row_group], row_linked[row_group]),
        (product.col_ids, cols[col_group], col_linked[col_group]),
    ):
        yield ids[is_linked], ids[representative[is_linked]]


def similar_sets(left: Columns, right: Columns, *, threshold: float) -> Iterator:
    """Yield the pairs that share a ``probe`` entry and have a binary cosine of at least ``threshold``.

    Non-probe entries make up less than ``threshold ** 2`` of a set, which gives an upper bound on a
    candidate pair's remaining overlap (prefix filtering).
    """
    product = CosineProduct(left, right, hubs=False)
    lookup = PairLookup(product)
    probes = CosineProduct(
        left[left.probe],
        right[right.probe],
        product.row_ids,
        product.col_ids,
        hubs=False,
    )
    for lo, hi in probes.row_batches():
        pairs = probes.pairs(lo, hi)
        pairs = pairs[
            np.flatnonzero(product.row_ids[pairs.row] < product.col_ids[pairs.col])
        ]
        sizes = probes.row_norm2[pairs.row], probes.col_norm2[pairs.col]
        max_overlap = np.minimum(
            pairs.count + threshold**2 * np.maximum(*sizes), np.minimum(*sizes)
        )
        is_candidate = max_overlap + 1e-9 >= threshold * np.sqrt(np.multiply(*sizes))
        pairs = lookup.sums(pairs.row[is_candidate], pairs.col[is_candidate])
        pairs = pairs[product.cosine(pairs) >= threshold]
        yield product.row_ids[pairs.row], product.col_ids[
            pairs.col
        ], pairs.count, product.cosine(pairs)


def likely_nearest(left: Columns, right: Columns, *, n_candidates: int) -> Iterator:
    """Approximate ``nearest`` using only the ``strong`` entries of ``right``, appending each pair's exact cosine."""
    full = CosineProduct(left, right, hubs=False)
    lookup = PairLookup(full)
    limits = np.full(full.n_rows, n_candidates)
    approx = CosineProduct(
        left, right[right.strong], full.row_ids, full.col_ids, hubs=False
    )
    for top in approx.best(
        approx.cosine, limits, _self_pair_keys(full), 0.0, shelf=None
    ):
        pairs = lookup.sums(top.row, top.col)
        yield full.row_ids[top.row], top.rank, full.col_ids[
            top.col
        ], pairs.count, top.score, full.cosine(pairs)


def _self_pair_keys(product: SparseProduct) -> np.ndarray:
    return encode_pair_keys(
        Columns(id=product.row_ids, other_id=product.row_ids),
        product.row_ids,
        product.col_ids,
    )
