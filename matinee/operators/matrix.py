"""Transformations from the rating log to the sparse user-by-movie matrix, and summary statistics for both.

A log row is *valid* if it has both ids and a rating from 0 to 5. A *cell* is the current rating of a
(user, movie) pair. A rating of 0 is a tombstone that deletes an earlier rating, so it produces no cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import floor_div
from matinee.functions.ratings import is_valid
from matinee.operators.ordering import with_global_position
from matinee.operators.skew import skew_safe_join

PAIR_KEYS = ["user_id", "movie_id"]
MOVIES_PER_PAGE = 65_536


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates and zero ratings."""
    return ratings.filter(is_valid())


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Return the valid rows as ``(user_id, movie_id, rating)``."""
    return filter_valid_ratings(ratings).select(*PAIR_KEYS, "rating")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to each pair's latest ``rating`` and ``ts``, including zeros; ``n_rows`` counts its valid rows.

    A null ``ts`` is treated as oldest. Ties are broken by the highest rating.
    """
    grouped = filter_valid_ratings(ratings).groupBy(*PAIR_KEYS)
    latest = grouped.agg(
        F.expr("max(struct(ts, rating)) AS winner"), F.expr("count(*) AS n_rows")
    )
    return latest.selectExpr(
        *PAIR_KEYS, "winner.rating AS rating", "winner.ts AS ts", "n_rows"
    )


def utility_matrix(ratings: DataFrame) -> DataFrame:
    """Return the cells with each pair's latest ``ts`` and its ``n_rows``."""
    return get_latest_ratings(ratings).filter("rating > 0")


def cells(ratings: DataFrame) -> DataFrame:
    """Return the cells as ``(user_id, movie_id, rating)``."""
    return utility_matrix(ratings).select(*PAIR_KEYS, "rating")


def compute_rating_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest ``events`` that supersede their pair's ``stored`` rating, along with that ``old_rating``.

    ``stored`` must retain tombstones, or a late-arriving event would restore a deleted rating. ``old_rating``
    is 0 for a new pair. Replaying events that were already merged produces no changes.
    """
    incoming = get_latest_ratings(events).drop("n_rows")
    existing = stored.selectExpr(*PAIR_KEYS, "struct(ts, rating) AS old")
    changes = incoming.join(existing, PAIR_KEYS, "left").filter(
        "old IS NULL OR struct(ts, rating) > old"
    )
    return changes.selectExpr(
        *PAIR_KEYS, "rating", "ts", "coalesce(old.rating, 0) AS old_rating"
    )


def compare_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each pair in ``new``, return both ratings (null if absent or deleted) and the merge ``outcome``."""
    previous = old.filter("rating > 0").selectExpr(*PAIR_KEYS, "rating AS old_rating")
    joined = new.join(previous, PAIR_KEYS, "left").selectExpr(
        *PAIR_KEYS, "old_rating", "nullif(rating, 0) AS rating", "ts"
    )
    return joined.selectExpr(
        "*",
        """CASE WHEN old_rating <=> rating THEN 'same' WHEN old_rating IS NULL THEN 'insert'
                WHEN rating IS NULL THEN 'delete' ELSE 'update' END AS outcome""",
    )


def user_means(interactions: DataFrame) -> DataFrame:
    """Compute each user's rating count, sum and mean, with and without zero ratings."""
    totals = interactions.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("count_if(rating > 0) AS n_nonzero"),
        F.expr("sum(rating) AS rating_sum"),
    )
    return totals.selectExpr(
        "*",
        "rating_sum / n_ratings AS mean_all",
        "try_divide(rating_sum, n_nonzero) AS mean_nonzero",
    )


def center_ratings(interactions: DataFrame) -> DataFrame:
    """Add ratings centered on the user's mean, which excludes zeros for ``centered`` but not ``centered_all``.

    A rating of 0 means unrated and stays 0.
    """
    return skew_safe_join(interactions, user_means(interactions), "user_id").selectExpr(
        *interactions.columns,
        "if(rating > 0, rating - mean_nonzero, 0) AS centered",
        "if(rating > 0, rating - mean_all, 0) AS centered_all",
    )


def collect_user_histories(cells: DataFrame) -> DataFrame:
    """Collect each user's cells into one row, sorted by movie. Use ``paginate_histories`` if too long for a row."""
    return _collect_history(cells, ["user_id"])


def paginate_histories(cells: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Split each user's cells, sorted by movie, into rows of at most ``page_size`` with a zero-based ``page``."""
    indexed, _ = with_global_position(cells, PAIR_KEYS)
    user_offsets = indexed.groupBy("user_id").agg(F.expr("min(position) AS start"))
    paged = skew_safe_join(indexed, user_offsets, "user_id").withColumn(
        "page", floor_div("position - start", page_size)
    )
    return _collect_history(paged, ["user_id", "page"])


def _collect_history(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.expr("count(*) AS n_movies"),
        F.expr("sort_array(collect_list(struct(movie_id, rating))) AS history"),
    )


def matrix_stats(interactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the shape of the matrix indexed by raw ids, its entry count and any ``extra_aggs``."""
    return interactions.agg(
        F.expr("try_add(max(user_id), 1) AS matrix_rows"),
        F.expr("try_add(max(movie_id), 1) AS matrix_cols"),
        F.expr("count(*) AS n_ratings"),
        *extra_aggs,
    )


def top_entries(interactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-rated entries with their ``rank``, breaking ties by lowest user id, then movie id."""
    top_n = interactions.orderBy(F.desc("rating"), *PAIR_KEYS).limit(n)
    collected = top_n.selectExpr(
        "sort_array(collect_list(struct(-rating, user_id, movie_id, rating))) AS entries"
    )
    return collected.selectExpr("posexplode(entries)").selectExpr(
        "pos + 1 AS rank", "col.user_id", "col.movie_id", "col.rating"
    )


def build_dense_ids(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(user_id, user_index)`` and ``(movie_id, movie_index)``, with zero-based indices in id order."""
    ids = interactions.selectExpr(
        "stack(2, false, user_id, true, movie_id) AS (is_movie, id)"
    ).distinct()
    indexed, _ = with_global_position(ids, ["is_movie", "id"])
    users = indexed.filter("NOT is_movie").selectExpr(
        "id AS user_id", "position AS user_index"
    )
    movies = indexed.filter("is_movie").selectExpr(
        "id AS movie_id", f"position - {users.count()} AS movie_index"
    )
    return users, movies


def with_dense_ids(
    interactions: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the indices from ``build_dense_ids`` to the interactions."""
    indexed = skew_safe_join(
        skew_safe_join(interactions, users, "user_id"), movies, "movie_id"
    )
    return indexed.select(*PAIR_KEYS, "user_index", "movie_index", "rating")


def find_unrated_ranges(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each user's unrated catalogue movies as maximal contiguous ranges in movie id order.

    A range is the gap between two rated movies, so the result is no larger than the matrix. Gaps are found
    within catalogue pages and then between pages, so even the longest history spans multiple window partitions.
    """
    movie_positions, n_movies = with_global_position(
        catalog.select("movie_id"), ["movie_id"]
    )
    sentinels = (
        cells.select("user_id")
        .distinct()
        .selectExpr("user_id", f"explode(array(-1L, {n_movies}L)) AS position")
    )
    rated = (
        skew_safe_join(cells, movie_positions, "movie_id", "inner")
        .select("user_id", "position")
        .union(sentinels)
    )
    rated = rated.withColumn("page", floor_div("position", MOVIES_PER_PAGE))
    gaps_within_pages = rated.selectExpr(
        "user_id",
        "lag(position) OVER (PARTITION BY user_id, page ORDER BY position) + 1 AS first",
        "position - 1 AS last",
    )
    page_bounds = rated.groupBy("user_id", "page").agg(
        F.expr("min(position) AS lo"), F.expr("max(position) AS hi")
    )
    gaps_between_pages = page_bounds.selectExpr(
        "user_id", "lag(hi) OVER (PARTITION BY user_id ORDER BY page) + 1", "lo - 1"
    )
    gaps = gaps_within_pages.union(gaps_between_pages).filter("first <= last")
    for bound in ("first", "last"):
        gaps = skew_safe_join(
            gaps,
            movie_positions.selectExpr(
                f"position AS {bound}", f"movie_id AS {bound}_movie_id"
            ),
            bound,
        )
    return gaps.selectExpr(
        "user_id", "first_movie_id", "last_movie_id", "last - first + 1 AS n_movies"
    )
