"""Queries that ingest raw CSV data and upsert changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest, list_upkeep, updates
from matinee.operators import catalog, matrix
from matinee.plans import sql
from matinee.plans.folder import DataFolder

RATING_LINES_CTE = r"""fielded AS (
    SELECT *, [trim(field, ' "' || chr(13)) FOR field IN string_split(raw_line, ',')] AS fields FROM rating_lines),
bound AS (
    SELECT *, fields[list_position(header, 'userId')] AS u, fields[list_position(header, 'movieId')] AS m,
           fields[list_position(header, 'rating')] AS r, fields[list_position(header, 'timestamp')] AS t
    FROM fielded LEFT JOIN (
        SELECT file_name, fields AS header FROM fielded
        WHERE line_no = 1 AND list_sort(fields) = ['movieId', 'rating', 'timestamp', 'userId']) USING (file_name)
    WHERE line_no > 1),
parsed AS (
    SELECT file_name, line_no,
           CASE WHEN header IS NULL THEN 'header' WHEN len(fields) <> 4 THEN 'fields'
                WHEN NOT (regexp_full_match(u, '[0-9]{1,18}') AND regexp_full_match(m, '[0-9]{1,18}')) THEN 'id'
                WHEN NOT regexp_full_match(r, '[0-9]+(\.[0-9]+)?') OR try_cast(r AS DOUBLE) > 5 THEN 'rating'
                WHEN NOT regexp_full_match(t, '[0-9]{0,18}') THEN 'timestamp' ELSE 'ok' END AS status,
           try_cast(if(status = 'ok', u, NULL) AS BIGINT) AS user_id,
           try_cast(if(status = 'ok', m, NULL) AS BIGINT) AS movie_id,
           try_cast(if(status = 'ok', r, NULL) AS DOUBLE) AS rating,
           try_cast(if(status = 'ok', t, NULL) AS BIGINT) AS ts
    FROM bound)"""

MOVIE_LINES_CTE = r"""records AS (
    SELECT file_name, line_no,
           regexp_extract(regexp_replace(raw_line, '\r$', ''),
                          '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                          ['a', 'b', 'c']) AS raw,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN [raw['a'], raw['b'], raw['c']]] AS fields
    FROM movie_lines WHERE line_no > 1),
loaded_movies AS (
    SELECT fields[1]::BIGINT AS movie_id, last(fields[2] ORDER BY file_name, line_no) AS title,
           list_sort(list_distinct(flatten(list(string_split(fields[3], '|'))))) AS genres, count(*) AS n_lines
    FROM records WHERE regexp_full_match(fields[1], '[0-9]{1,18}') GROUP BY ALL)"""


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ratings CSV lines and return each one's validation status and, if accepted, its typed values."""
    data = DataFolder(spark, data_dir)
    version = ingest.load_ratings(
        spark, data.path("rating_lines"), data.output("ratings")
    )
    accepted_df = version.read("ratings").selectExpr("*", "'ok' AS status")
    return (
        version.read("rejected")
        .drop("raw_line")
        .unionByName(accepted_df, allowMissingColumns=True)
    )


LOAD_RATINGS_CSV_SQL = f"WITH {RATING_LINES_CTE} SELECT * FROM parsed"


def load_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movie CSV files and return the stored catalogue, merged to one row per movie."""
    data = DataFolder(spark, data_dir)
    return ingest.load_movies(
        spark, data.path("movie_lines"), data.output("movies")
    ).read("catalog")


LOAD_MOVIES_CSV_SQL = f"WITH {MOVIE_LINES_CTE} SELECT * FROM loaded_movies"


def csv_to_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish genre-based recommendations from raw CSV data in a single restartable job."""
    data = DataFolder(spark, data_dir)
    paths = data.path("movie_lines"), data.path("rating_lines"), data.output("lists")
    return ingest.csv_to_recommendations(
        spark, *paths, vocabulary=data.vocabulary()
    ).read("lists")


CSV_TO_RECOMMENDATIONS_JOB_SQL = f"""
WITH {RATING_LINES_CTE}, {MOVIE_LINES_CTE}, train AS (FROM parsed WHERE status = 'ok' AND {sql.SPLIT_BUCKET} < 8000),
     {sql.genres_cte("SELECT movie_id, unnest(genres) AS name FROM loaded_movies")}, {sql.affinity_ctes("train")}
{sql.top_titles_query("affinity", "loaded_movies")}"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into the stored matrix and return the outcome for each (user, movie) pair."""
    data = DataFolder(spark, data_dir)
    output_path = data.output("ratings")
    old_version = updates.store_ratings(spark, data.path("ratings"), output_path)
    new_version = updates.merge_rating_feed(
        spark, data.path("rating_feed"), output_path
    )
    return matrix.compare_ratings(
        old_version.read("ratings"), new_version.read("ratings")
    )


RATINGS_UPSERT_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MERGED_RATINGS}, compared AS (
    SELECT user_id, movie_id, nullif(a.rating, 0) AS old_rating, nullif(b.rating, 0) AS rating, b.ts
    FROM ({sql.latest_ratings_query("merged")}) b LEFT JOIN ({sql.latest_ratings_query("valid")}) a USING (user_id, movie_id))
SELECT *, CASE WHEN old_rating IS NULL AND rating IS NOT NULL THEN 'insert'
               WHEN old_rating IS NOT NULL AND rating IS NULL THEN 'delete'
               WHEN old_rating <> rating THEN 'update' ELSE 'same' END AS outcome
FROM compared"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to the stored catalogue and return the active movies."""
    data = DataFolder(spark, data_dir)
    output_path = data.output("catalog")
    updates.store_catalog(spark, data.path("movies"), output_path)
    return catalog.get_active_movies(
        updates.merge_movie_edits(spark, data.path("movie_edits"), output_path).read(
            "movies"
        )
    )


CATALOG_UPSERT_SQL = """
WITH winners AS (
    SELECT * FROM movie_edits WHERE movie_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)
SELECT movie_id, title, genres, edit_id FROM winners WHERE edit_kind = 'upsert'
UNION ALL SELECT movie_id, title, genres, NULL FROM movies ANTI JOIN winners USING (movie_id)"""


def list_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff of the published genre-based recommendations after merging the rating feed and movie edits."""
    data = DataFolder(spark, data_dir)
    output_path = data.output("lists")
    list_upkeep.publish_lists(
        spark,
        data.path("movies"),
        data.path("ratings"),
        output_path,
        vocabulary=data.vocabulary(),
    )
    return list_upkeep.refresh_lists(
        spark, data.path("movie_edits"), data.path("rating_feed"), output_path
    ).read("changes")


def _unrated_recommendations_sql(ratings_table: str, movies: str) -> str:
    return f"""
    WITH {sql.cells_cte(ratings_table)},
         {sql.genres_cte(f"SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM {movies}")},
         {sql.affinity_ctes("cells")}, unseen AS (FROM affinity ANTI JOIN cells USING (user_id, movie_id))
    {sql.top_titles_query("unseen", movies)}"""


LIST_REFRESH_JOB_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MERGED_RATINGS}, edited AS ({CATALOG_UPSERT_SQL}),
     a AS ({_unrated_recommendations_sql("valid", "movies")}), b AS ({_unrated_recommendations_sql("merged", "edited")})
SELECT user_id, movie_id, a.rank AS old_rank, b.rank, b.score, b.title,
       CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left'
            WHEN a.rank <> b.rank THEN 'moved' ELSE 'same' END AS outcome
FROM a FULL JOIN b USING (user_id, movie_id)"""
