"""Content-based filtering queries that use movie genres."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import recommend
from matinee.operators import baselines, content, ranking, segments
from matinee.plans import sql
from matinee.plans.folder import DataFolder

_AFFINITY = f"{sql.VALID_RATINGS}, {sql.GENRES}, {sql.affinity_ctes('valid')}"


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genres with their ``slot`` index, mapping unknown genres to Other."""
    data = DataFolder(spark, data_dir)
    return content.encode_genres(data.catalog(), data.table("genre_slots"))


ENCODE_GENRES_SQL = f"WITH {sql.GENRES} SELECT movie_id, genre, slot FROM genres LEFT JOIN genre_slots USING (genre)"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre weights as the product of the rating matrix and the genre matrix."""
    data = DataFolder(spark, data_dir)
    return data.genres().profile_weights(data.interactions())


USER_PROFILES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.GENRES}
SELECT user_id, genre, sum(rating) AS weight, count(*) AS n_ratings
FROM valid JOIN genres USING (movie_id) GROUP BY ALL HAVING sum(rating) > 0"""


def content_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinity between the user's profile and the movie's genres for each score request."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    return genres.score(data.score_requests(), genres.profiles(data.interactions()))


CONTENT_SCORE_SQL = f"""
WITH {_AFFINITY}
SELECT request_id, user_id, movie_id, score FROM score_requests LEFT JOIN affinity USING (user_id, movie_id)"""


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 movies by genre affinity, including rated movies and zero scores.

    Profiles are built from all of the user's ratings.
    """
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    return genres.recommend(genres.profiles(data.interactions()))


RECOMMEND_CONTENT_SQL = f"""
WITH {_AFFINITY} SELECT user_id, {sql.rank()}, movie_id, score FROM affinity QUALIFY rank <= 10"""


def recommend_content_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 10 movies per user with a genre affinity above 0.8."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    return genres.recommend(genres.profiles(data.interactions()), threshold=0.8)


RECOMMEND_CONTENT_ABOVE_SQL = f"""
WITH {_AFFINITY} SELECT user_id, {sql.rank()}, movie_id, score FROM affinity WHERE score > 0.8 QUALIFY rank <= 10"""


def recommend_content_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated movies by genre affinity."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    ratings = data.interactions()
    recommendations = genres.recommend(
        genres.profiles(ratings), seen=ratings.filter("rating > 0")
    )
    return ranking.attach_titles(recommendations, genres.catalog)


RECOMMEND_CONTENT_UNSEEN_SQL = f"""
WITH {_AFFINITY}, unseen AS (FROM affinity ANTI JOIN (FROM valid WHERE rating > 0) USING (user_id, movie_id))
{sql.top_titles_query("unseen")}"""


def content_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies by genre affinity for each list request, using its list size and threshold."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    requests = data.table("list_requests")
    profiles = genres.profiles(ranking.filter_users(data.interactions(), requests))
    return ranking.attach_titles(genres.answer(requests, profiles), genres.catalog)


CONTENT_LIST_REQUESTS_SQL = f"""
WITH {_AFFINITY}
SELECT request_id, {sql.rank("request_id")}, user_id, movie_id, score, title
FROM list_requests JOIN affinity USING (user_id) JOIN movies USING (movie_id)
WHERE round(score, 6) > coalesce(threshold, 0) QUALIFY rank <= coalesce(list_size, 10)"""


def content_based_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the content-based job on the training set and return each user's published top 10, with titles."""
    data = DataFolder(spark, data_dir)
    paths = data.path("movies"), data.path("ratings"), data.output("lists")
    return recommend.content_based(spark, *paths, vocabulary=data.vocabulary()).read(
        "lists"
    )


CONTENT_BASED_JOB_SQL = f"WITH {sql.ROW_SPLIT}, {sql.GENRES}, {sql.affinity_ctes('train')} {sql.top_titles_query('affinity')}"


def content_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold job on an exact split and return its published recommendations above 0, with titles."""
    data = DataFolder(spark, data_dir)
    paths = data.path("movies"), data.path("ratings"), data.output("lists")
    return recommend.content_threshold(
        spark, *paths, pair=(1, 31), vocabulary=data.vocabulary()
    ).read("lists")


CONTENT_THRESHOLD_JOB_SQL = f"""
WITH {sql.EXACT_CELL_SPLIT}, {sql.GENRES}, {sql.affinity_ctes("train")}
{sql.top_titles_query("(FROM affinity WHERE score > 0)")}"""


def cold_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by genre affinity for each cold-start (unrated) movie."""
    data = DataFolder(spark, data_dir)
    return data.genres().cold_movie_audience(data.interactions())


COLD_MOVIE_AUDIENCE_SQL = f"""
WITH {_AFFINITY}
SELECT movie_id, {sql.rank("movie_id", tie_break="user_id")}, user_id, score
FROM affinity ANTI JOIN (FROM valid WHERE rating > 0) USING (movie_id) QUALIFY rank <= 10"""


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by mean rating, for cold-start users."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    return ranking.attach_titles(
        baselines.top_movies_by_genre(data.cells(), genres), genres.catalog
    )


GENRE_CHARTS_SQL = f"""
WITH {sql.CELLS}, {sql.GENRES}
SELECT genre, {sql.rank("genre")}, movie_id, score, n_raters, title
FROM (SELECT movie_id, avg(rating) AS score, count(*) AS n_raters FROM cells GROUP BY ALL)
JOIN genres USING (movie_id) JOIN movies USING (movie_id) WHERE n_raters >= 5 QUALIFY rank <= 10"""


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 8 segments by their genre profiles."""
    data = DataFolder(spark, data_dir)
    genres = data.genres()
    return segments.taste_clusters(
        genres.profiles(data.interactions()), len(genres.axes)
    )


def favorite_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 highest-rated movies with titles, which are null if missing from the catalog."""
    data = DataFolder(spark, data_dir)
    favorites = ranking.rank_predictions(data.cells(), score="rating")
    return ranking.attach_titles(
        favorites.selectExpr("user_id", "rank", "movie_id", "rating AS score"),
        data.catalog(),
    )


FAVORITE_TITLES_SQL = (
    f"WITH {sql.CELLS} {sql.top_titles_query('(SELECT *, rating AS score FROM cells)')}"
)
