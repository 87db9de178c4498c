"""Cheaper similarity searches, for catalogues where many movies each have a very large number of raters."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import ranking_order
from matinee.functions.ratings import pair_hash
from matinee.kernels import similarity as kernels
from matinee.operators.grid import Grid
from matinee.operators.ranking import merge_tile_top_k, filter_users
from matinee.operators.similarity import (
    NEAREST_COLUMNS,
    NEAREST_SCHEMA,
    PAIR_SCHEMA,
    vectors_to_cells,
    route_vectors_to_tiles,
    find_nearest_neighbors,
    drop_zero_vectors,
)
from matinee.operators.skew import skew_safe_join, top_k
from matinee.sources.scratch import materialize

INITIAL_PROBE_DEPTH = 3


def sample_raters(
    cells: DataFrame, max_per_movie: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of at most ``max_per_movie`` cells per movie."""
    return top_k(cells, ["movie_id"], [pair_hash(seed), "user_id"], max_per_movie).drop(
        "rank"
    )


def find_similar_users(cells: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find user pairs with binary cosine similarity of at least ``threshold``, lower id first, by prefix filtering.

    Such users share at least ``threshold ** 2`` of either history, so they can't overlap in just their
    most popular movies. Candidates are generated only from each user's rarer movies, then verified on
    full histories (Bayardo, Ma and Srikant, 2007). There are no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    popularity = cells.groupBy("movie_id").agg(
        F.expr("int(4 * log2(count(*))) AS fame")
    )
    bucketed_cells = materialize(skew_safe_join(cells, popularity, "movie_id"))
    bucket_counts = bucketed_cells.groupBy("user_id", "fame").count()
    bucket_counts = bucket_counts.selectExpr(
        "user_id",
        "fame",
        "sum(count) OVER (PARTITION BY user_id ORDER BY fame DESC) AS as_famous",
        "double(sum(count) OVER (PARTITION BY user_id)) AS norm2",
    )
    probe_expr = f"as_famous + 1e-9 >= norm2 * {threshold**2}D AS probe"
    entries = skew_safe_join(bucketed_cells, bucket_counts, ["user_id", "fame"])
    vectors = materialize(
        entries.selectExpr(
            "user_id AS id", "movie_id AS via", "1D AS weight", "norm2", probe_expr
        )
    )
    grid = Grid.sparse(vectors, vectors)
    return grid.run(
        partial(kernels.similar_sets, threshold=threshold),
        PAIR_SCHEMA,
        **route_vectors_to_tiles(grid, vectors, vectors),
    )


def approximate_nearest_neighbors(
    vectors: DataFrame,
    k: int = 10,
    floor: float = 0.0,
    recall: float = 0.92,
    sample_size: int = 200,
) -> DataFrame:
    """Approximate ``find_nearest_neighbors`` with about ``recall`` or better, returning exact similarities.

    A movie's raters are compared only with its strongest positive and negative entries, and the top
    candidates by that partial similarity are rescored exactly. The probe depth, which limits both, is
    doubled until it reaches the target recall against an exact search on a sample of users. The same
    depth is then used for all users, so the result doesn't depend on partitioning.
    """
    vectors = drop_zero_vectors(vectors)
    sample = (
        vectors.selectExpr("id AS user_id")
        .distinct()
        .orderBy(F.xxhash64("user_id"))
        .limit(sample_size)
    )
    sample = materialize(filter_users(vectors, sample, "id"))
    overlapping = materialize(
        skew_safe_join(
            vectors, sample.select("via").distinct(), "via", "left_semi"
        ).select(vectors.columns)
    )
    exact_pairs = _pairs(
        find_nearest_neighbors(overlapping, k, floor, vectors_to_cells(sample))
    )
    probe_depth = INITIAL_PROBE_DEPTH * k
    while len(
        exact_pairs
        & _pairs(_probe_neighbors(sample, overlapping, k, floor, probe_depth))
    ) < min(recall, 1) * len(exact_pairs):
        probe_depth *= 2
    return _probe_neighbors(vectors, vectors, k, floor, probe_depth)


def _probe_neighbors(
    left: DataFrame, right: DataFrame, k: int, floor: float, probe_depth: int
) -> DataFrame:
    """Score candidates on each movie's ``probe_depth`` strongest entries per sign, then rescore the best exactly."""
    right = right.selectExpr(
        "*", "weight > 0 AS likes", "struct(-weight * weight / norm2, id) AS standing"
    )
    cutoffs = top_k(right, ["via", "likes"], ["standing"], probe_depth).filter(
        f"rank = {probe_depth:d}"
    )
    right = skew_safe_join(
        right, cutoffs.selectExpr("via", "likes", "standing AS bar"), ["via", "likes"]
    )
    right = materialize(
        right.selectExpr(
            "id", "via", "weight", "norm2", "nvl(standing <= bar, true) AS strong"
        )
    )
    grid = Grid.sparse(left, right)
    kernel = partial(kernels.likely_nearest, n_candidates=k + probe_depth)
    tile_candidates = grid.run(
        kernel,
        f"{NEAREST_SCHEMA}, exact double",
        **route_vectors_to_tiles(grid, left, right),
    )
    candidates = (
        merge_tile_top_k(tile_candidates, grid.n_columns, k + probe_depth)
        .filter(F.col("exact") > floor)
        .drop("score")
    )
    return top_k(candidates, ["id"], ranking_order("exact", "other_id"), k).toDF(
        *NEAREST_COLUMNS
    )


def _pairs(neighbors: DataFrame) -> set:
    return set(neighbors.select("user_id", "neighbor_id").collect())
