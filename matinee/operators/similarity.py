"""User-user and movie-movie cosine similarity.

The operators take sparse *vectors*: rows ``(id, via, rating, weight, norm2)``, one per rating matrix
cell, where ``via`` is the dimension and ``norm2`` is the squared L2 norm of the id's whole vector.
Binary vectors compare which movies were rated; mean-centered vectors compare the rating values.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels import similarity as kernels
from matinee.operators.grid import Grid, colocate_by_key
from matinee.operators.ranking import UserFilter, merge_tile_top_k, filter_users
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize

SIMILARITY_EPSILON = 1e-9
PAIR_SCHEMA = "user_id bigint, neighbor_id bigint, n_common bigint, similarity double"
PACKED_SCHEMA = (
    "id bigint, target int, packed_via array<bigint>, packed_weight array<double>"
)
NEAREST_SCHEMA = "id bigint, rank int, other_id bigint, n_common bigint, score double"
NEAREST_COLUMNS = ["user_id", "rank", "neighbor_id", "n_common", "similarity"]


def binary_vectors(
    cells: DataFrame, of: str = "user_id", over: str = "movie_id"
) -> DataFrame:
    """Build vectors with weight 1 for each cell. Their cosine is ``n_common / sqrt(size * other_size)``."""
    norms = cells.groupBy(of).agg(F.expr("double(count(*)) AS norm2"))
    entries = skew_safe_join(cells, norms, of)
    return materialize(
        entries.selectExpr(
            f"{of} AS id", f"{over} AS via", "rating", "1D AS weight", "norm2"
        )
    )


def centered_vectors(cells: DataFrame) -> DataFrame:
    """Build each user's mean-centered rating vector. A user with constant ratings gets a zero vector.

    Vectors are scaled by the user's number of cells. This leaves cosines unchanged and keeps all sums
    of half-star ratings exact, so results don't depend on summation order. For other ratings,
    subtracting such sums risks catastrophic cancellation, so squared deviations are summed directly.
    """
    user_stats = cells.groupBy("user_id").agg(
        F.expr("double(count(*)) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("sum(rating * rating) AS squares"),
        F.expr("var_pop(rating) AS variance"),
        F.expr("bool_and(2 * rating = rint(2 * rating)) AS half_stars"),
        F.expr("min(rating) < max(rating) AS varies"),
    )
    entries = skew_safe_join(cells, user_stats, "user_id").selectExpr(
        "user_id AS id",
        "movie_id AS via",
        "rating",
        "if(varies, n * rating - total, 0) AS weight",
        "if(varies, n * if(half_stars, n * squares - total * total, n * n * variance), 0) AS norm2",
    )
    return materialize(entries)


def vectors_to_cells(vectors: DataFrame) -> DataFrame:
    """Project user vectors back to rating cells, which avoids recomputing the cells."""
    return vectors.selectExpr("id AS user_id", "via AS movie_id", "rating")


def route_vectors_to_tiles(
    grid: Grid, left: DataFrame, right: DataFrame
) -> dict[str, DataFrame]:
    """Route two sets of vectors over the same ids to the grid tiles that multiply them."""
    return {
        "left": grid.to_rows(left.drop("rating"), meeting=right, same_ids=True),
        "right": grid.to_columns(right.drop("rating"), meeting=left, same_ids=True),
    }


def find_similar_pairs(
    vectors: DataFrame, floor: float = SIMILARITY_EPSILON
) -> DataFrame:
    """Return ``(user_id, neighbor_id, n_common, similarity)`` where the absolute similarity exceeds ``floor``.

    Each pair appears once, lower id first. The result covers every pair of users with a movie in common,
    so it is quadratic in the most popular movie's rater count. ``find_nearest_neighbors`` and the
    predictors avoid this growth.
    """
    if floor >= 0:
        vectors = drop_zero_vectors(vectors)
    grid = Grid.sparse(vectors, vectors, lists_all_pairs=True)
    return grid.run(
        partial(kernels.cosines, one_way=True, floor=floor),
        PAIR_SCHEMA,
        **route_vectors_to_tiles(grid, vectors, vectors),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    stack_expr = (
        "stack(2, user_id, neighbor_id, neighbor_id, user_id) AS (user_id, neighbor_id)"
    )
    return pairs.selectExpr(stack_expr, "* EXCEPT (user_id, neighbor_id)")


def compute_similarities(vectors: DataFrame, users: UserFilter = None) -> DataFrame:
    """Return all non-zero similarities between ``users`` and other users, in the ``find_similar_pairs`` schema."""
    vectors = drop_zero_vectors(vectors)
    left = vectors if users is None else materialize(filter_users(vectors, users, "id"))
    grid = Grid.sparse(left, vectors, lists_all_pairs=True)
    return grid.run(
        partial(kernels.cosines, one_way=False, floor=0.0),
        PAIR_SCHEMA,
        **route_vectors_to_tiles(grid, left, vectors),
    )


def compute_packed_similarities(
    vectors: DataFrame, routes: DataFrame, users: UserFilter = None
) -> DataFrame:
    """Return the ``compute_similarities`` result packed into rows ``(id, target, packed_via, packed_weight)``.

    Each row holds many neighbors. ``routes`` has an ``(id, target)`` row for every destination that needs
    the pairs in which that id is the neighbor. Tiles assign targets as they compute the pairs, so
    individual pairs are never joined or shuffled.
    """
    vectors = drop_zero_vectors(vectors)
    left = vectors if users is None else materialize(filter_users(vectors, users, "id"))
    grid = Grid.sparse(left, vectors, lists_all_pairs=True)
    tile_inputs = route_vectors_to_tiles(grid, left, vectors)
    if not grid.small:
        tile_inputs = {
            name: materialize(entries) for name, entries in tile_inputs.items()
        }
    routes = (
        grid.to_columns(routes)
        if grid.small
        else colocate_by_key(routes, tile_inputs["right"])
    )
    return grid.run(kernels.packed_cosines, PACKED_SCHEMA, routes=routes, **tile_inputs)


def find_nearest_neighbors(
    vectors: DataFrame, k: int, floor: float = 0.0, users: UserFilter = None
) -> DataFrame:
    """Return each user's ``k`` nearest neighbors with a similarity above ``floor``.

    The columns are ``(user_id, rank, neighbor_id, n_common, similarity)``. The result is exact, but avoids
    enumerating the pairs of ids that share only hot ``via`` keys.
    """
    if k < 1 or floor < 0:
        raise ValueError(
            f"k must be at least 1 and floor at least 0, not {k} and {floor}"
        )
    vectors = drop_zero_vectors(vectors)
    left = filter_users(vectors, users, "id")
    grid = Grid.sparse(left, vectors)
    tile_top_k = grid.run(
        partial(kernels.nearest, k=k, floor=float(floor)),
        NEAREST_SCHEMA,
        **route_vectors_to_tiles(grid, left, vectors),
    )
    return merge_tile_top_k(tile_top_k, grid.n_columns, k).toDF(*NEAREST_COLUMNS)


def find_similar_movies(cells: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` nearest movies by the binary cosine similarity of their raters."""
    neighbors = find_nearest_neighbors(
        binary_vectors(cells, of="movie_id", over="user_id"), k
    )
    return neighbors.withColumnsRenamed(
        {"user_id": "movie_id", "neighbor_id": "other_movie_id"}
    )


def get_binary_cell_changes(changes: DataFrame) -> DataFrame:
    """Filter ``compute_rating_changes`` output to cells added (``flip`` 1) or removed (``flip`` -1).

    Other rating changes don't affect binary similarity.
    """
    cell_changes = changes.filter("(rating > 0) != (old_rating > 0)")
    return cell_changes.selectExpr(
        "user_id", "movie_id", "if(rating > 0, 1D, -1D) AS flip"
    )


def split_pairs_by_users(
    pairs: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``pairs`` into those that include one of ``users`` and the rest. ``users`` must be distinct."""
    flagged = pairs
    for id_col in ("user_id", "neighbor_id"):
        flagged = skew_safe_join(
            flagged,
            users.selectExpr(f"user_id AS {id_col}", f"true AS has_{id_col}"),
            id_col,
        )
    has_user = F.expr("coalesce(has_user_id, has_neighbor_id, false)")
    return flagged.filter(has_user).select(pairs.columns), flagged.filter(
        ~has_user
    ).select(pairs.columns)


def recompute_pairs(
    stale_pairs: DataFrame, new_cells: DataFrame, cell_changes: DataFrame
) -> DataFrame:
    """Incrementally update the binary ``find_similar_pairs`` result for the users in ``cell_changes``.

    ``cell_changes`` comes from ``get_binary_cell_changes``. Each pair includes its ``old_similarity``, and
    pairs that no longer share a movie have an ``n_common`` of 0. Only added and removed cells are
    multiplied: with ``D = new - old`` and ``S = new + old``, overlaps change by ``(D S' + S D') / 2``.
    """
    delta = cell_changes.toDF("id", "via", "weight")
    raters = new_cells.selectExpr("user_id AS id", "movie_id AS via", "2D AS weight")
    raters = skew_safe_join(raters, delta.select("via").distinct(), "via", "left_semi")
    new_plus_old = materialize(
        raters.unionByName(delta.withColumn("weight", F.expr("-weight")))
    )
    grid = Grid.sparse(delta, new_plus_old, lists_all_pairs=True)
    overlap_deltas = grid.run(
        kernels.dots,
        "id bigint, other_id bigint, dot double",
        **route_vectors_to_tiles(grid, delta, new_plus_old),
    )
    overlap_deltas = overlap_deltas.filter("id != other_id AND dot != 0").selectExpr(
        "least(id, other_id)", "greatest(id, other_id)", "dot / 2", "0D"
    )
    overlaps = (
        stale_pairs.selectExpr(
            "user_id", "neighbor_id", "double(n_common) AS n_common", "similarity"
        )
        .union(overlap_deltas)
        .groupBy("user_id", "neighbor_id")
        .agg(
            F.expr("bigint(sum(n_common)) AS n_common"),
            F.expr("max(similarity) AS old_similarity"),
        )
        .filter("n_common > 0 OR old_similarity > 0")
    )
    cell_counts = new_cells.groupBy("user_id").agg(F.expr("double(count(*)) AS size"))
    overlaps = skew_safe_join(overlaps, cell_counts, "user_id")
    overlaps = skew_safe_join(
        overlaps, cell_counts.toDF("neighbor_id", "other_size"), "neighbor_id"
    )
    return overlaps.selectExpr(
        "user_id",
        "neighbor_id",
        "n_common",
        "old_similarity",
        "coalesce(n_common / sqrt(size * other_size), 0) AS similarity",
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Drop zero vectors. Their similarity is always zero, so multiplying them is wasted work."""
    return vectors.filter("norm2 > 0")
