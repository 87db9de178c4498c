"""Test that top-k search over factor vectors processes tiles in batches and ranks exactly despite float32 precision."""

import numpy as np
import pytest

from matinee.kernels import shelf
from matinee.kernels.arrays import Columns
from matinee.operators import grid, search
from tests.support import collect_sorted_rows


@pytest.fixture
def tiles_at_once(monkeypatch):
    """Record the tile count of each grid run, with limits lowered so that searching ``points`` needs a 5x5 grid."""
    monkeypatch.setattr(grid, "ENTRIES_PER_TILE", 8)
    original_run, tile_counts = grid.Grid.run, []

    def spy_run(tile_grid, *args, **kwargs):
        tile_counts.append(tile_grid.n_rows * tile_grid.n_columns)
        return original_run(tile_grid, *args, **kwargs)

    monkeypatch.setattr(grid.Grid, "run", spy_run)
    return tile_counts


def points(spark):
    """Return 40 vectors, their self-pairs, and the expected top 3 matches for each vector, excluding itself."""
    vectors = spark.range(40).selectExpr(
        "id", "array(float(id % 7 - 3), float(id % 5 - 2)) AS vector"
    )
    expected = []
    for a in range(40):
        ranked = sorted(
            (-(a % 7 - 3) * (b % 7 - 3) - (a % 5 - 2) * (b % 5 - 2), b)
            for b in range(40)
            if b != a
        )
        expected += [
            (a, rank, b, -score) for rank, (score, b) in enumerate(ranked[:3], 1)
        ]
    return vectors, vectors.selectExpr("id", "id AS other_id"), expected


def test_large_search_shuffles_tiles_in_batches(spark, tiles_at_once):
    vectors, self_pairs, expected = points(spark)
    assert (
        collect_sorted_rows(
            search.find_top_matches(
                vectors, vectors, 2, 3, excluded=self_pairs, rounded=False
            )
        )
        == expected
    )
    assert tiles_at_once == [15, 15]


@pytest.mark.parametrize("scale", [1, 1e3, 1e20])
@pytest.mark.parametrize("seed", range(5))
def test_ranking_is_exact_for_scores_tied_in_float32(monkeypatch, seed, scale):
    monkeypatch.setattr(shelf, "ITEMS_PER_OFFER", 64)
    rng = np.random.default_rng(seed)
    item_vectors = (scale * (1 + rng.integers(-3, 4, (300, 70)) * 2.0**-23)).astype(
        "f4"
    )[rng.integers(0, 300, 500)]
    query_vectors = (
        scale * rng.normal(size=(30, 70)) * (np.arange(30) > 2)[:, None]
    ).astype("f4")
    list_sizes = rng.integers(1, 20, 30)
    excluded_mask = rng.random((30, 500)) < rng.random((30, 1)) ** 4
    queries = Columns(id=np.arange(30), vector=query_vectors, list_size=list_sizes)
    items = Columns(id=np.arange(500), vector=item_vectors)
    excluded = Columns(**dict(zip(("id", "other_id"), np.nonzero(excluded_mask))))
    batches = shelf.best_matches(
        queries, items, excluded, cosine=False, floor=-np.inf, rounded=False
    )
    order = np.argsort(
        -(query_vectors[:, None].astype(float) * item_vectors).sum(axis=2),
        kind="stable",
    )
    top_items = [
        order[row][~excluded_mask[row, order[row]]][: list_sizes[row]]
        for row in range(30)
    ]
    expected = [
        (row, rank, item)
        for row in range(30)
        for rank, item in enumerate(top_items[row], 1)
    ]
    assert sorted(entry for batch in batches for entry in zip(*batch[:3])) == expected
