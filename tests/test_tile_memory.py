"""Test per-task memory usage and data replication in tiled matrix products."""

import tracemalloc

import numpy as np
import pytest

from matinee.kernels import shelf
from matinee.kernels.arrays import Columns
from matinee.operators import grid, neighbors, similarity
from tests.support import collect_sorted_rows


def test_large_matrix_blocks_are_not_fully_replicated_to_tiles(spark):
    tile_grid = grid.Grid._sized(
        spark.range(1_000_000).selectExpr("id AS via", "28D AS l", "28D AS r")
    )
    assert (
        not tile_grid.small
        and 28e6 / tile_grid.n_rows + 28e6 / tile_grid.n_columns <= 2.1e6
    )


def test_users_are_colocated_with_their_community_without_rating_its_top_movie(
    spark, monkeypatch
):
    monkeypatch.setattr(grid, "ENTRIES_PER_TILE", 2_500)
    monkeypatch.setattr(grid, "MAX_UNFILTERED_COPIES", 0)
    entries = spark.range(10_000).selectExpr(
        "id div 10 AS id", "id div 100 * 10 + id % 10 AS via"
    )
    entries = entries.filter("id % 10 != via % 10")
    tile_grid = grid.Grid.sparse(entries, entries)
    assert [
        routed.count()
        for routed in similarity.route_vectors_to_tiles(
            tile_grid, entries, entries
        ).values()
    ] == [9_000, 9_000]


def test_tiles_emit_neighbor_sets_as_arrays_instead_of_pairs(spark, monkeypatch):
    original_run, tile_outputs = grid.Grid.run, []

    def spy_run(*args, **kwargs):
        tile_outputs.append(original_run(*args, **kwargs))
        return tile_outputs[-1]

    monkeypatch.setattr(grid.Grid, "run", spy_run)
    ratings = spark.range(400).selectExpr(
        "id div 2 AS user_id", "id % 2 AS movie_id", "double(id % 2 + 1) AS rating"
    )
    neighbor_ids = [
        [neighbor for neighbor in range(200) if neighbor != user] for user in range(200)
    ]
    expected = [
        (user, neighbor_ids[user], neighbor_ids[user], 199) for user in range(200)
    ]
    assert (
        collect_sorted_rows(
            neighbors.collect_neighbor_sets(similarity.centered_vectors(ratings))
        )
        == expected
    )
    assert tile_outputs[0].count() <= 4 * 200


def test_rating_replication_is_bounded_regardless_of_user_pair_count(spark):
    entries = spark.range(200_000).selectExpr(
        "id div 10 AS id", "id div 9000 * 10 + id % 10 AS via"
    )
    assert grid.Grid.two_hops(entries, entries, entries.toDF("via", "id")).n_rows <= 5


def test_streamed_inputs_are_chunked_on_id_boundaries(spark, monkeypatch):
    monkeypatch.setattr(grid, "ROWS_PER_PORTION", 7_000)
    df = spark.range(12_000).selectExpr("id div 3 AS id", "0 AS block")

    def count_chunk_rows(held, first, second):
        yield [len(held.id)], [len(first.id)], [len(second.id)], [
            len(set(first.id) | set(second.id))
        ]

    inputs = dict.fromkeys(["held", "first", "second"], df)
    schema = "held int, first int, second int, ids int"
    chunk_sizes = collect_sorted_rows(
        grid.cogroup_blocks(
            inputs, 1, count_chunk_rows, schema, streamed=["first", "second"]
        )
    )
    assert (
        chunk_sizes
        == [(12_000, 1_497, 1_497, 499)] + [(12_000, 3_501, 3_501, 1_167)] * 3
    )


def test_search_peak_memory_is_small_multiple_of_item_vector_size():
    rng = np.random.default_rng(0)
    items = Columns(id=np.arange(100_000), vector=rng.random((100_000, 19)))
    queries = Columns(
        id=np.arange(70), vector=rng.random((70, 19)), list_size=np.full(70, 10)
    )
    tracemalloc.start()
    n_matches = sum(
        len(batch[0])
        for batch in shelf.best_matches(queries, items, cosine=True, floor=-np.inf)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_matches == 700 and peak_bytes < 4 * items.vector.nbytes
