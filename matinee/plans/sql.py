"""Common table expressions (CTEs) shared by the SQL versions of the queries."""

IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5"
DIGEST = "md5('0:' || user_id || ':' || movie_id)"
SPLIT_BUCKET = f"(('0x' || left({DIGEST}, 8))::BIGINT % 10000)"

VALID_RATINGS = f"valid AS (SELECT * FROM ratings WHERE {IS_VALID})"
MERGED_RATINGS = f"""merged AS (
    SELECT * FROM (FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM rating_feed) WHERE {IS_VALID})"""
ROW_SPLIT = f"{VALID_RATINGS}, train AS (FROM valid WHERE {SPLIT_BUCKET} < 8000), test AS (FROM valid WHERE {SPLIT_BUCKET} >= 8000)"
EXACT_SPLIT = f"""{VALID_RATINGS}, split AS (
    SELECT *, if(row_number() OVER (ORDER BY {DIGEST}, ts NULLS FIRST, rating) <= count(*) OVER () * 4 // 5,
                 'train', 'test') AS side
    FROM valid)"""


def latest_ratings_query(source: str) -> str:
    """Build a query that deduplicates ``source`` to the latest row per (user, movie) pair."""
    return f"""SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""


def cells_cte(source: str, cte_name: str = "cells") -> str:
    """Build a CTE of the latest rating per (user, movie) pair in ``source``, dropping pairs where it is 0."""
    return f"{cte_name} AS (SELECT user_id, movie_id, rating, ts FROM ({latest_ratings_query(source)}) WHERE rating > 0)"


CELLS = f"{VALID_RATINGS}, {cells_cte('valid')}"
CELL_SPLIT = f"{CELLS}, train AS (FROM cells WHERE {SPLIT_BUCKET} < 8000), test AS (FROM cells WHERE {SPLIT_BUCKET} >= 8000)"
EXACT_CELL_SPLIT = f"""{EXACT_SPLIT}, kept AS (FROM split WHERE side = 'train'), {cells_cte("kept", "train")}"""


def genres_cte(genre_names_query: str) -> str:
    """Build the ``genres(movie_id, genre)`` CTE from a query that returns ``(movie_id, name)``."""
    return f"""genres AS (
        SELECT DISTINCT movie_id, coalesce(genre, 'Other') AS genre
        FROM ({genre_names_query}) LEFT JOIN genre_slots ON name = genre)"""


GENRES = genres_cte(
    "SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies"
)


def affinity_ctes(source: str) -> str:
    """Build the ``profiles`` CTE from ``source``, and ``affinity(user_id, movie_id, score)`` per profile and movie."""
    return f"""profiles AS (
        SELECT user_id, genre, sum(rating) AS weight FROM {source} JOIN genres USING (movie_id)
        GROUP BY ALL HAVING sum(rating) > 0),
    affinity AS (
        SELECT user_id, movie_id, coalesce(dot, 0) / sqrt(norm2 * size) AS score
        FROM (SELECT user_id, sum(weight * weight) AS norm2 FROM profiles GROUP BY ALL)
        CROSS JOIN (SELECT movie_id, count(*) AS size FROM genres GROUP BY ALL)
        LEFT JOIN (SELECT user_id, movie_id, sum(weight) AS dot FROM profiles JOIN genres USING (genre) GROUP BY ALL)
            USING (user_id, movie_id))"""


def binary_cosine_ctes(source: str, cte_name: str = "pairs") -> str:
    """Build a ``(user_id, neighbor_id, n_common, similarity)`` CTE from the binarized ratings in ``source``."""
    return f"""{cte_name} AS (
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {source})
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common,
               count(*) / sqrt(max(a.size) * max(b.size)) AS similarity
        FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL)"""


def centered_cosine_ctes(source: str) -> str:
    """Build the ``pairs(user_id, neighbor_id, n_common, similarity)`` CTE from mean-centred ``source`` ratings."""
    return f"""pairs AS (
        WITH centered AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM {source}),
             sized AS (SELECT *, sqrt(sum(c * c) OVER (PARTITION BY user_id)) AS norm FROM centered)
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common,
               coalesce(sum(a.c * b.c) / nullif(max(a.norm) * max(b.norm), 0), 0) AS similarity
        FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL)"""


def weighted_scores_cte(
    source: str, condition: str, cte_name: str = "votes", pairs: str = "pairs"
) -> str:
    """Build a ``(user_id, movie_id, n, score)`` CTE of similarity-weighted mean ratings.

    Each score averages the ratings in ``source`` from the neighbours that satisfy ``condition``.
    """
    return f"""{cte_name} AS (
        SELECT p.user_id, r.movie_id, count(*) AS n,
               if(abs(sum(similarity)) > 1e-9, sum(similarity * rating) / sum(similarity), 0) AS score
        FROM {pairs} p JOIN {source} r ON r.user_id = p.neighbor_id WHERE {condition} GROUP BY ALL)"""


MOVIE_MEANS = """means AS (
    SELECT movie_id, count(*) AS n_raters, avg(rating) AS item_mean, sum(total) / sum(n) AS pooled
    FROM train JOIN (SELECT user_id, count(*) AS n, sum(rating) AS total FROM train GROUP BY ALL) USING (user_id)
    GROUP BY ALL)"""

RMSE = "sqrt(avg(pow(coalesce(prediction, 0) - rating, 2)))"
RMSE_COVERED = "sqrt(avg(pow(prediction - rating, 2)))"


def rank(
    partition_by: str = "user_id", score: str = "score", tie_break: str = "movie_id"
) -> str:
    """Build a ``rank`` window expression that orders each partition by descending rounded score."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, {tie_break}))::INT AS rank"


def top_titles_query(source: str, catalog: str = "movies") -> str:
    """Build a query for each user's 10 highest-scoring rows in ``source``, joined with movie titles."""
    return f"""SELECT user_id, {rank()}, movie_id, score, title
        FROM {source} LEFT JOIN {catalog} USING (movie_id) QUALIFY rank <= 10"""
