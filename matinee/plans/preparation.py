"""Queries that clean, split, reshape and inspect the rating log."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import prepare
from matinee.operators import audit, matrix
from matinee.plans import sql
from matinee.plans.folder import DataFolder
from matinee.sources.scratch import materialize


def to_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings as typed (user, movie, rating) triples, without deduplicating."""
    return DataFolder(spark, data_dir).interactions()


TO_INTERACTIONS_SQL = (
    f"WITH {sql.VALID_RATINGS} SELECT user_id, movie_id, rating FROM valid"
)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an approximately 80/20 train/test split of the valid ratings."""
    data = DataFolder(spark, data_dir)
    return prepare.write_random_split(
        spark, data.path("ratings"), data.output("split")
    ).read("split")


SPLIT_RANDOM_SQL = f"""
WITH {sql.VALID_RATINGS} SELECT *, {sql.SPLIT_BUCKET}::INT AS bucket, if(bucket < 8000, 'train', 'test') AS side FROM valid"""


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an exact 80/20 train/test split of the valid ratings."""
    data = DataFolder(spark, data_dir)
    return prepare.write_exact_split(
        spark, data.path("ratings"), data.output("split")
    ).read("split")


SPLIT_EXACT_SQL = f"WITH {sql.EXACT_SPLIT} SELECT * FROM split"


def utility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sparse utility matrix, with one current rating per (user, movie) pair."""
    data = DataFolder(spark, data_dir)
    return prepare.write_utility_matrix(
        spark, data.path("ratings"), data.output("matrix")
    ).read("matrix")


UTILITY_MATRIX_SQL = f"""
WITH {sql.CELLS}
SELECT * FROM cells
JOIN (SELECT user_id, movie_id, count(*) AS n_rows FROM valid GROUP BY ALL) USING (user_id, movie_id)"""


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the rating matrix and the number of valid ratings."""
    return matrix.matrix_stats(DataFolder(spark, data_dir).interactions())


MATRIX_STATS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT max(user_id) + 1 AS matrix_rows, max(movie_id) + 1 AS matrix_cols, count(*) AS n_ratings FROM valid"""


def top_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest valid ratings."""
    return matrix.top_entries(DataFolder(spark, data_dir).interactions())


TOP_ENTRIES_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT (row_number() OVER (ORDER BY rating DESC, user_id, movie_id))::INT AS rank, user_id, movie_id, rating
FROM valid QUALIFY rank <= 10"""


def matrix_inspection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest training ratings, each with the matrix shape and the train/test row counts."""
    data = DataFolder(spark, data_dir)
    return prepare.inspect_matrix(
        spark, data.path("ratings"), data.output("inspection")
    ).read("entries")


MATRIX_INSPECTION_JOB_SQL = f"""
WITH {sql.ROW_SPLIT}
SELECT (row_number() OVER (ORDER BY rating DESC, user_id, movie_id))::INT AS rank, user_id, movie_id, rating,
       (SELECT max(user_id) + 1 FROM valid) AS matrix_rows, (SELECT max(movie_id) + 1 FROM valid) AS matrix_cols,
       (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test
FROM train QUALIFY rank <= 10"""


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and mean, with and without zero ratings."""
    return matrix.user_means(DataFolder(spark, data_dir).interactions())


USER_MEANS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, count(nullif(rating, 0)) AS n_nonzero, sum(rating) AS rating_sum,
       avg(rating) AS mean_all, avg(nullif(rating, 0)) AS mean_nonzero
FROM valid GROUP BY ALL"""


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre the valid ratings per user to remove user bias and make users comparable."""
    return matrix.center_ratings(DataFolder(spark, data_dir).interactions())


CENTER_RATINGS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, movie_id, rating,
       if(rating = 0, 0, rating - avg(nullif(rating, 0)) OVER (PARTITION BY user_id)) AS centered,
       if(rating = 0, 0, rating - avg(rating) OVER (PARTITION BY user_id)) AS centered_all
FROM valid"""


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's current ratings into an array sorted by movie ID."""
    return matrix.collect_user_histories(DataFolder(spark, data_dir).cells())


USER_HISTORIES_SQL = f"""
WITH {sql.CELLS}
SELECT user_id, count(*) AS n_movies, list(struct_pack(movie_id, rating) ORDER BY movie_id) AS history
FROM cells GROUP BY ALL"""


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's sorted history at 100 movies per page to stay within serving-store row size limits."""
    return matrix.paginate_histories(DataFolder(spark, data_dir).cells(), page_size=100)


USER_HISTORY_PAGES_SQL = f"""
WITH {sql.CELLS}
SELECT user_id, page, count(*) AS n_movies, list(struct_pack(movie_id, rating) ORDER BY movie_id) AS history
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1) // 100 AS page FROM cells)
GROUP BY ALL"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings with contiguous zero-based user and movie indices, and write the ID mappings."""
    data = DataFolder(spark, data_dir)
    return prepare.write_dense_index(
        spark, data.path("ratings"), data.output("index")
    ).read("matrix")


DENSE_ID_INDEX_SQL = f"""
WITH {sql.CELLS}
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating
FROM cells"""


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unrated catalogue movies as movie ID ranges."""
    data = DataFolder(spark, data_dir)
    return matrix.find_unrated_ranges(materialize(data.cells()), data.catalog())


UNRATED_CANDIDATES_SQL = f"""
WITH {sql.CELLS}, marked AS (
    SELECT user_id, movie_id, rating, count(rating) OVER (PARTITION BY user_id ORDER BY movie_id) AS run
    FROM (SELECT DISTINCT user_id FROM cells) CROSS JOIN movies LEFT JOIN cells USING (user_id, movie_id))
SELECT user_id, min(movie_id) AS first_movie_id, max(movie_id) AS last_movie_id, count(*) AS n_movies
FROM marked WHERE rating IS NULL GROUP BY user_id, run"""


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows that would break or bias the recommenders, grouped by data quality issue."""
    data = DataFolder(spark, data_dir)
    return audit.audit_ratings(data.ratings(), data.catalog())


RATINGS_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) AS copy_no,
           row_number() OVER (PARTITION BY user_id, movie_id) AS pair_no,
           movie_id IN (SELECT movie_id FROM movies) AS catalogued
    FROM ratings)
SELECT finding, count(copy_no) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT unnest(['all', 'null_user', 'null_movie', 'null_rating', 'null_ts', 'bad_rating', 'zero_rating',
                     'uncatalogued', 'exact_repeat', 'repeated_pair']) AS finding)
LEFT JOIN numbered ON CASE finding
    WHEN 'all' THEN true WHEN 'null_user' THEN user_id IS NULL WHEN 'null_movie' THEN movie_id IS NULL
    WHEN 'null_rating' THEN rating IS NULL WHEN 'null_ts' THEN ts IS NULL
    WHEN 'bad_rating' THEN rating NOT BETWEEN 0 AND 5 WHEN 'zero_rating' THEN rating = 0
    WHEN 'uncatalogued' THEN movie_id IS NOT NULL AND NOT catalogued WHEN 'exact_repeat' THEN copy_no > 1
    ELSE pair_no > 1 AND user_id IS NOT NULL AND movie_id IS NOT NULL END
GROUP BY ALL"""


def unknown_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary genres, which silently map to ``Other``, with their movie and rating counts."""
    data = DataFolder(spark, data_dir)
    return audit.find_unknown_genres(
        data.catalog(), data.table("genre_slots"), data.interactions()
    )


UNKNOWN_GENRE_REPORT_SQL = f"""
WITH {sql.VALID_RATINGS}, names AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre_name FROM movies)
SELECT genre_name, count(DISTINCT movie_id) AS n_movies, min(movie_id) AS first_movie_id, count(rating) AS n_ratings
FROM names LEFT JOIN valid USING (movie_id) WHERE genre_name NOT IN (SELECT genre FROM genre_slots) GROUP BY ALL"""


def approx_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, movies and rated (user, movie) pairs per genre."""
    data = DataFolder(spark, data_dir)
    return audit.estimate_genre_matrix_sizes(data.interactions(), data.genres())
