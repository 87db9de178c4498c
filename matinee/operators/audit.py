"""Data quality reports and size estimates for the input data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.content import GenreSpace
from matinee.operators.matrix import PAIR_KEYS
from matinee.operators.skew import skew_safe_join

SKETCH_BITS = 14

# Row-level checks, as SQL predicates.
_ROW_CHECKS = {
    "all": "true",
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_ts": "ts IS NULL",
    "bad_rating": "isnan(rating) OR rating < 0 OR rating > 5",
    "zero_rating": "rating = 0",
}
# Checks per (user, movie) pair, as SQL expressions that count the affected rows.
_PAIR_CHECKS = {
    "uncatalogued": "if(movie_id IS NOT NULL AND catalogued IS NULL, n_all, 0)",
    "exact_repeat": "n_all - n_distinct",
    "repeated_pair": "if(user_id IS NOT NULL AND movie_id IS NOT NULL, n_all - 1, 0)",
}


def audit_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(finding, n_rows, n_users)`` for each data quality check on the raw log. A row may fail several.

    Counts roll up from identical rows to pairs to users, so distinct counts don't need to rescan the log.
    """
    row_counts = ratings.groupBy(*PAIR_KEYS, "rating", "ts").agg(
        F.expr("count(*) AS copies")
    )
    pair_counts = row_counts.groupBy(*PAIR_KEYS).agg(
        F.expr("count(*) AS n_distinct"),
        *(
            F.expr(f"sum(if({predicate}, copies, 0)) AS n_{name}")
            for name, predicate in _ROW_CHECKS.items()
        ),
    )
    pair_counts = skew_safe_join(
        pair_counts, catalog.selectExpr("movie_id", "true AS catalogued"), "movie_id"
    )
    count_exprs = {name: f"n_{name}" for name in _ROW_CHECKS} | _PAIR_CHECKS
    user_counts = pair_counts.groupBy("user_id").agg(
        *(F.expr(f"sum({expr}) AS n_{name}") for name, expr in count_exprs.items())
    )
    findings = ", ".join(
        f"""struct('{name}' AS finding, coalesce(sum(n_{name}), 0) AS n_rows,
                   count(if(n_{name} > 0, user_id, NULL)) AS n_users)"""
        for name in count_exprs
    )
    return user_counts.selectExpr(f"array({findings}) AS findings").selectExpr(
        "inline(findings)"
    )


def find_unknown_genres(
    catalog: DataFrame, slots: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return the genre names missing from ``slots``, with counts of the affected movies and ratings."""
    genre_names = catalog.selectExpr(
        "movie_id", "explode(array_distinct(genres)) AS genre_name"
    )
    unknown_genres = skew_safe_join(
        genre_names, slots.selectExpr("genre AS genre_name"), "genre_name", "left_anti"
    )
    rating_counts = unknown_genres.join(
        interactions.groupBy("movie_id").count(), "movie_id", "left"
    )
    return rating_counts.groupBy("genre_name").agg(
        F.expr("count(*) AS n_movies"),
        F.expr("min(movie_id) AS first_movie_id"),
        F.expr("coalesce(sum(count), 0) AS n_ratings"),
    )


def estimate_genre_matrix_sizes(
    interactions: DataFrame, genres: GenreSpace
) -> DataFrame:
    """Count each genre's ratings and estimate its distinct users, movies and pairs to within about 1%.

    A single pass builds HyperLogLog sketches, and only the sketches are shuffled.
    """
    distinct_keys = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": "xxhash64(user_id, movie_id)",
    }
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({key_expr}, {SKETCH_BITS})) AS {name}"
        )
        for name, key_expr in distinct_keys.items()
    )
    return (
        genres.by_genre(interactions)
        .groupBy("genre")
        .agg(F.expr("count(*) AS n_ratings"), *estimates)
    )
