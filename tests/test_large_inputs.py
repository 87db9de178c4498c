"""Test the code paths for large inputs, and the bounds they guarantee, by lowering the size limits."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from matinee.operators import (
    components,
    grid,
    ordering,
    search,
    similarity,
    skew,
    split,
)
from matinee.plans.folder import DataFolder
from matinee.plans.index import QUERIES
from tests.support import collect_sorted_rows, get_sample_folder


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{key.replace('_', '.')}": value for key, value in values.items()
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_users_and_movies_are_split_across_tiles(spark):
    n = 6_000
    ratings = spark.range(n).selectExpr(
        "stack(3, -1L, id, id, -1L, id div 4, id % 1500) AS (user_id, movie_id)",
        "3D AS rating",
    )
    vectors = similarity.binary_vectors(ratings)
    tile_grid = grid.Grid(16, 16)
    for routed in similarity.route_vectors_to_tiles(
        tile_grid, vectors, vectors
    ).values():
        assert routed.groupBy("block").count().agg(F.max("count")).first()[0] < n / 4


def test_disjoint_communities_are_not_replicated_in_large_grid(spark, monkeypatch):
    monkeypatch.setattr(grid, "ENTRIES_PER_TILE", 1_000)
    ratings = spark.range(20_000).selectExpr(
        "id div 10 AS user_id", "id div 200 * 10 + id % 10 AS movie_id", "3D rating"
    )
    vectors = similarity.binary_vectors(ratings)
    tile_grid = grid.Grid.sparse(vectors, vectors)
    assert min(tile_grid.n_rows, tile_grid.n_columns) >= 16
    assert [
        routed.count()
        for routed in similarity.route_vectors_to_tiles(
            tile_grid, vectors, vectors
        ).values()
    ] == [20_000, 20_000]


def compute_tile_loads(vectors):
    """Return the entry and product counts per tile of the similarity grid, and the total number of tiles."""
    tile_grid = grid.Grid.sparse(vectors, vectors)
    left, right = (
        side.groupBy("block", "via").count()
        for side in similarity.route_vectors_to_tiles(
            tile_grid, vectors, vectors
        ).values()
    )
    counts_by_tile = (
        left.toDF("block", "via", "l")
        .join(right.toDF("block", "via", "r"), ["block", "via"])
        .groupBy("block")
    )
    loads = counts_by_tile.agg(
        F.expr("sum(l + r) AS entries"), F.expr("sum(l * r) AS products")
    ).toPandas()
    return loads, tile_grid.n_rows * tile_grid.n_columns


def test_dense_rating_matrix_is_distributed_across_all_tiles(spark, monkeypatch):
    monkeypatch.setattr(grid, "parallelism", lambda session: 128)
    vectors = spark.range(1_500 * 4_000).selectExpr(
        "id div 4000 AS id", "id % 4000 AS via"
    )
    tile_grid = grid.Grid.sparse(vectors, vectors)
    # Every movie has the same raters, so tile sizes can be extrapolated from a single movie.
    for routed in similarity.route_vectors_to_tiles(
        tile_grid, *[vectors.where("via = 0")] * 2
    ).values():
        tile_sizes = routed.groupBy("block").count().toPandas()["count"] * 4_000
        assert len(tile_sizes) == 121 and tile_sizes.max() < grid.ENTRIES_PER_TILE / 4


def test_tile_skew_is_bounded_in_very_large_grid(spark, monkeypatch):
    monkeypatch.setattr(grid, "parallelism", lambda session: 1_024)
    loads, n_tiles = compute_tile_loads(
        similarity.binary_vectors(DataFolder(spark, get_sample_folder("sf0.1")).cells())
    )
    assert n_tiles == 1_024
    assert (
        loads.entries.max() < 5 * loads.entries.median()
        and loads.products.max() < 6 * loads.products.median()
    )


def test_skew_safe_join_lets_aqe_split_hot_key_between_aggregations(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) % 1000000 AS value"
    )
    joined = (
        skew.skew_safe_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.expr("sum(value * count) AS s"))
    )
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_skewJoin_skewedPartitionFactor=2,
        adaptive_advisoryPartitionSizeInBytes="10k",
    ):
        assert "skew=true" in get_executed_plan(joined.agg(F.max("s")))


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(5_000).selectExpr("id % 2 AS key", "id")
    assert "Partial" in get_executed_plan(skew.top_k(df, ["key"], ["id"], 3))
    expected = [
        (key, 2 * position + key, position + 1)
        for key in (0, 1)
        for position in range(1_500)
    ]
    assert collect_sorted_rows(skew.top_k(df, ["key"], ["id"], 1_500)) == expected


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, maxMetadataStringLength=1_000):
        plan = get_executed_plan(QUERIES["user_means"](spark, sample))
    assert "LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def test_global_position_is_contiguous_across_partitions(spark):
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        indexed_df, n_rows = ordering.with_global_position(
            spark.range(999).selectExpr("(id * 7 % 999) * 3 AS value"), ["value"]
        )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert (collect_sorted_rows(indexed_df), n_rows) == (
        [(3 * position, position) for position in range(999)],
        999,
    )


def test_finds_row_at_large_offset_by_range_narrowing(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_TO_INSPECT", 20)
    monkeypatch.setattr(ordering, "NARROWING_SLICES", 6)
    row, copy_index = ordering.find_row_at_position(
        spark.range(2_000).selectExpr("id", "3L AS copies"), ["id"], "copies", 4_001
    )
    assert (row.id, copy_index) == (1_333, 2)


def test_exact_split_divides_duplicate_rows_between_train_and_test(spark):
    df = spark.range(1_000).selectExpr(
        "if(id < 900, 1, id) AS user_id", "1L AS movie_id", "2D AS rating"
    )
    df = df.selectExpr("*", "bigint(NULL) AS ts")
    split_df = split.split_exact(df, 0.57)
    assert collect_sorted_rows(split_df.groupBy("side").count()) == [
        ("test", 430),
        ("train", 570),
    ]
    assert collect_sorted_rows(split_df.drop("side")) == collect_sorted_rows(df)


def test_connected_components_contracts_long_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    edges = (
        spark.range(400)
        .selectExpr("id AS source", "if(id < 299, id + 1, 1000) AS target")
        .where("source != 299")
    )
    actual = (
        components.connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(actual.drop("component")) == [(0, 300), (300, 101)]
