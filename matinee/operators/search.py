"""Exact top-k search between two tables of dense vectors.

Each tile multiplies a block of queries by a block of items and emits only each query's top matches, so the
full score matrix is never materialized as rows.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels import shelf
from matinee.operators.grid import Grid, block_id_sql, count_rows, parallelism
from matinee.operators.ranking import merge_tile_top_k
from matinee.operators.skew import skew_safe_join, top_k
from matinee.sources.scratch import materialize

MATCH_SCHEMA = "id bigint, rank int, other_id bigint, score double"
BYTES_PER_ENTRY = 32
DEPTH_STEP = 50
MAX_DEPTH = 2**31 - 1
WAVES_PER_PASS = 4


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    dim: int,
    k: int | None,
    *,
    excluded: DataFrame | None = None,
    cosine: bool = False,
    floor: float = -math.inf,
    rounded: bool = True,
    items_repeat: bool = False,
) -> DataFrame:
    """Return ``(id, rank, other_id, score)``: each query's top items by dot product or ``cosine`` similarity.

    Args:
        queries, items: ``(id, vector)``, with vectors of length ``dim``.
        k: the list length. If None, each list is correct only up to its query's own ``list_size``.
        excluded: ``(id, other_id)`` pairs to exclude from the results.
        floor: exclusive lower bound on the returned scores.
        rounded: compare scores at six decimals, so that mathematically equal scores tie.
        items_repeat: set if many items have identical vectors, such as movies with the same genres. Those
            tie, so only the lowest ids per vector are searched and the cost per query stops growing with
            the item count.
    """
    if k is not None:
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries = queries.selectExpr("id", "vector", f"{k:d} AS list_size")
    exclusions = [] if excluded is None else [excluded]
    kernel = partial(
        shelf.best_matches, cosine=cosine, floor=float(floor), rounded=rounded
    )

    def search(queries, items):
        grid = build_dense_grid(queries, items, dim, *exclusions)
        return search_in_passes(
            grid, partial(search_tiles, items), queries, *exclusions
        )

    def search_tiles(items, grid, queries, excluded=None):
        inputs = {"queries": grid.to_rows(queries), "items": grid.to_columns(items)}
        if excluded is not None:
            inputs["excluded"] = grid.to_tiles(excluded)
        tile_matches = grid.run(
            kernel,
            MATCH_SCHEMA,
            streamed=[name for name in inputs if name != "items"],
            **inputs,
        )
        return merge_tile_top_k(tile_matches, grid.n_columns, k, rounded)

    def limit_items_per_vector(depth):
        return materialize(top_k(items, ["vector"], ["id"], depth).drop("rank"))

    queries = materialize(queries)
    if not items_repeat:
        return search(queries, items)
    if k is not None and excluded is None:
        return search(queries, limit_items_per_vector(k))
    results, depth = [], DEPTH_STEP
    while not results or not queries.isEmpty():
        candidates = limit_items_per_vector(min(depth, MAX_DEPTH))
        ready_queries, queries = _split_by_depth(queries, candidates, excluded, depth)
        results.append(search(ready_queries, candidates))
        depth *= DEPTH_STEP
    return reduce(DataFrame.union, results)


def build_dense_grid(
    queries: DataFrame,
    items: DataFrame,
    dim: int,
    *pairs: DataFrame,
    pairs_per_query: int = 0,
) -> Grid:
    """Build a grid for two vector tables, sizing tiles to also fit their share of existing and expected pairs."""
    n_queries, n_items, *n_pairs = count_rows(queries, items, *pairs)
    bytes_per_element = 4 if dict(items.dtypes)["vector"] == "array<float>" else 8
    entries_per_vector = math.ceil(dim * bytes_per_element / BYTES_PER_ENTRY)
    n_cells = sum(n_pairs) + n_queries * pairs_per_query
    return Grid.dense(
        queries.sparkSession,
        n_queries * entries_per_vector,
        n_items * entries_per_vector,
        n_cells,
    )


def search_in_passes(
    grid: Grid, search_fn: Callable[..., DataFrame], *query_tables: DataFrame
) -> DataFrame:
    """Run ``search_fn(grid, *query_tables)`` on a few rows of a dense grid per pass, splitting the tables by ``id``.

    Together, the tiles hold the cross product of both sides' blocks. Each pass has only enough grid rows to keep
    the cores busy and releases its shuffle files, so disk usage grows at most linearly with the item count.
    """
    rows_per_pass = math.ceil(
        WAVES_PER_PASS * parallelism(query_tables[0].sparkSession) / grid.n_columns
    )
    n_passes = math.ceil(grid.n_rows / rows_per_pass)
    if grid.n_columns == 1 or n_passes == 1:
        return search_fn(grid, *query_tables)
    grid = replace(grid, n_rows=math.ceil(grid.n_rows / n_passes))
    predicates = (
        f"{block_id_sql('id', n_passes, salt='pass')} = {pass_id}"
        for pass_id in range(n_passes)
    )
    results = (
        search_fn(grid, *(df.filter(predicate) for df in query_tables))
        for predicate in predicates
    )
    return reduce(DataFrame.union, map(materialize, results))


def _split_by_depth(
    queries, candidates, excluded, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Split queries into those for which ``depth`` items per vector are guaranteed to suffice, and the rest."""
    with_depth = queries.selectExpr("*", "bigint(list_size) AS need")
    if excluded is not None:
        exclusions = skew_safe_join(
            excluded,
            candidates.selectExpr("id AS other_id", "xxhash64(vector) AS kind"),
            "other_id",
            "inner",
        )
        exclusions = (
            exclusions.groupBy("id", "kind")
            .count()
            .groupBy("id")
            .agg(F.expr("max(count) AS lost"))
        )
        with_depth = queries.join(exclusions, "id", "left").selectExpr(
            *queries.columns, "list_size + nvl(lost, 0) AS need"
        )
        with_depth = materialize(with_depth)
    return with_depth.filter(f"need <= {depth}").drop("need"), with_depth.filter(
        f"need > {depth}"
    ).drop("need")
