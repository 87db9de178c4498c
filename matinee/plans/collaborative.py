"""Collaborative filtering queries for rating prediction and movie recommendation."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import recommend
from matinee.operators import baselines, means, neighbor_lists, ranking, weighted
from matinee.operators.neighbors import (
    SIMILARITY_MARGIN,
    OVERLAP_RULE,
    POSITIVE_RULE,
    SIGNED_RULE,
)
from matinee.operators.similarity import (
    binary_vectors,
    vectors_to_cells,
    centered_vectors,
    find_nearest_neighbors,
)
from matinee.plans import sql
from matinee.plans.folder import DataFolder

_CENTERED = f"{sql.CELLS}, {sql.centered_cosine_ctes('cells')}"
_NEAREST_VOTES = f"""{_CENTERED}, closest AS (
    SELECT *, {sql.rank(score="similarity", tie_break="neighbor_id")} FROM pairs WHERE similarity > 0.0001),
    {sql.weighted_scores_cte("cells", "rank <= 20", pairs="closest")}"""

POOLED_ANSWERS_CTE = f"""{sql.CELLS}, answers AS (
    SELECT request_id, q.user_id, q.movie_id, count(c.user_id) AS n_raters, coalesce(sum(n), 0)::BIGINT AS n_pooled,
           coalesce(sum(total) / sum(n), 0) AS prediction
    FROM score_requests q LEFT JOIN cells c ON c.movie_id = q.movie_id AND c.user_id <> q.user_id
    LEFT JOIN (SELECT user_id, count(*) AS n, sum(rating) AS total FROM cells GROUP BY ALL) h ON h.user_id = c.user_id
    GROUP BY ALL)"""


def predict_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating as the pooled mean of all ratings by the movie's other raters."""
    data = DataFolder(spark, data_dir)
    return means.predict_pooled(
        data.score_requests(), means.MeanModel.fit(data.cells())
    ).drop("own_rating")


PREDICT_POOLED_SQL = f"WITH {POOLED_ANSWERS_CTE} SELECT * FROM answers"


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating as the mean of the other users' ratings of the movie."""
    data = DataFolder(spark, data_dir)
    return means.predict_item_mean(
        data.score_requests(), means.MeanModel.fit(data.cells())
    )


PREDICT_ITEM_MEAN_SQL = f"""
WITH {sql.CELLS}
SELECT request_id, q.user_id, q.movie_id, count(rating) AS n_raters, coalesce(avg(rating), 0) AS prediction
FROM score_requests q LEFT JOIN cells c ON c.movie_id = q.movie_id AND c.user_id <> q.user_id GROUP BY ALL"""


def predict_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict requested ratings weighted by centered cosine similarity, with signed and positive-only weights."""
    data = DataFolder(spark, data_dir)
    rules = {"neighbors": SIGNED_RULE, "positive": POSITIVE_RULE}
    predictions = weighted.weighted_ratings(
        data.score_requests(), centered_vectors(data.cells()), rules
    )
    column_renames = {"neighbors": "prediction", "positive": "prediction_positive"}
    return predictions.fillna(0.0, list(rules)).withColumnsRenamed(column_renames)


PREDICT_WEIGHTED_SQL = f"""
WITH {_CENTERED}, {sql.weighted_scores_cte("cells", "abs(similarity) > 0.0001", "a")},
     {sql.weighted_scores_cte("cells", "similarity > 0.0001", "b")}
SELECT request_id, user_id, movie_id, coalesce(a.n, 0) AS n_neighbors, coalesce(a.score, 0) AS prediction,
       coalesce(b.n, 0) AS n_positive, coalesce(b.score, 0) AS prediction_positive
FROM score_requests LEFT JOIN a USING (user_id, movie_id) LEFT JOIN b USING (user_id, movie_id)"""


def predict_weighted_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict requested ratings weighted by each rater's binary cosine similarity to the requesting user."""
    data = DataFolder(spark, data_dir)
    return weighted.predict_weighted(
        data.score_requests(), binary_vectors(data.cells()), OVERLAP_RULE
    )


PREDICT_WEIGHTED_BINARY_SQL = f"""
WITH {sql.CELLS}, {sql.binary_cosine_ctes("cells")}, {sql.weighted_scores_cte("cells", "true")}
SELECT request_id, user_id, movie_id, coalesce(n, 0) AS n_neighbors, coalesce(score, 0) AS prediction
FROM score_requests LEFT JOIN votes USING (user_id, movie_id)"""


def predict_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict requested ratings from a table of each user's 20 nearest neighbors."""
    data = DataFolder(spark, data_dir)
    vectors = centered_vectors(data.cells())
    return weighted.predict_from_neighbors(
        data.score_requests(),
        find_nearest_neighbors(vectors, 20, SIMILARITY_MARGIN),
        vectors_to_cells(vectors),
    )


PREDICT_NEAREST_NEIGHBORS_SQL = f"""
WITH {_NEAREST_VOTES}
SELECT request_id, user_id, movie_id, coalesce(n, 0) AS n_neighbors, coalesce(score, 0) AS prediction
FROM score_requests LEFT JOIN votes USING (user_id, movie_id)"""


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every requested rating, falling back from neighbors to the movie, user and global means."""
    data = DataFolder(spark, data_dir)
    return weighted.predict_with_fallback(
        data.score_requests(), centered_vectors(data.cells())
    )


PREDICT_WITH_FALLBACK_SQL = f"""
WITH {_CENTERED}, {sql.weighted_scores_cte("cells", "similarity > 0.0001")}, levels AS (
    SELECT request_id, 1 AS step, 'neighbors' AS source, score AS prediction, n AS n_cells
    FROM score_requests JOIN votes USING (user_id, movie_id)
    UNION ALL SELECT request_id, 2, 'movie', avg(rating), count(*) FROM score_requests q
    JOIN cells c ON c.movie_id = q.movie_id AND c.user_id IS DISTINCT FROM q.user_id GROUP BY request_id
    UNION ALL SELECT request_id, 3, 'user', avg(rating), count(*) FROM score_requests q
    JOIN cells c ON c.user_id = q.user_id AND c.movie_id IS DISTINCT FROM q.movie_id GROUP BY request_id
    UNION ALL SELECT request_id, 4, 'global', (SELECT avg(rating) FROM cells), (SELECT count(*) FROM cells)
    FROM score_requests)
SELECT request_id, user_id, movie_id, source, prediction, n_cells FROM score_requests JOIN levels USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY step) = 1"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3 neighbors with the largest absolute weight in each requested prediction."""
    data = DataFolder(spark, data_dir)
    explanations = weighted.explain_predictions(
        data.score_requests(), centered_vectors(data.cells())
    )
    return explanations.select(
        "request_id", "rank", "neighbor_id", "similarity", "rating", "weight_share"
    )


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {_CENTERED}
SELECT request_id, {sql.rank("request_id", "abs(similarity)", "neighbor_id")}, neighbor_id, similarity, rating,
       abs(similarity) / sum(abs(similarity)) OVER (PARTITION BY request_id) AS weight_share
FROM score_requests q JOIN pairs USING (user_id) JOIN cells c ON c.user_id = neighbor_id AND c.movie_id = q.movie_id
WHERE abs(similarity) > 0.0001 QUALIFY rank <= 3"""


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 requested movies by pooled prediction, with titles."""
    data = DataFolder(spark, data_dir)
    requested_pairs = data.score_requests().drop("request_id").dropna().distinct()
    ranked = ranking.rank_predictions(
        means.predict_pooled(requested_pairs, means.MeanModel.fit(data.cells()))
    )
    ranked = ranked.selectExpr("user_id", "rank", "movie_id", "prediction AS score")
    return ranking.attach_titles(ranked, data.catalog())


RANK_PREDICTIONS_SQL = f"""
WITH {POOLED_ANSWERS_CTE}, asked AS (
    SELECT DISTINCT user_id, movie_id, prediction AS score FROM answers
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
{sql.top_titles_query("asked")}"""


def recommend_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated movies by the weighted mean rating of all positively similar users."""
    data = DataFolder(spark, data_dir)
    catalog = data.catalog()
    recommendations = neighbor_lists.recommend_neighbors(
        centered_vectors(data.cells()), catalog, rule=POSITIVE_RULE
    )
    return ranking.attach_titles(recommendations, catalog)


RECOMMEND_NEIGHBORS_SQL = f"""
WITH {_CENTERED}, {sql.weighted_scores_cte("cells", "similarity > 0.0001")}, unrated AS (
    SELECT user_id, movie_id, coalesce(score, 0) AS score FROM (SELECT DISTINCT user_id FROM cells) CROSS JOIN movies
    ANTI JOIN cells USING (user_id, movie_id) LEFT JOIN votes USING (user_id, movie_id))
{sql.top_titles_query("unrated")}"""


def recommend_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated movies from their 20 nearest neighbors, scored on the rating scale."""
    data = DataFolder(spark, data_dir)
    catalog = data.catalog()
    return ranking.attach_titles(
        neighbor_lists.recommend_nearest(centered_vectors(data.cells()), catalog),
        catalog,
    )


RECOMMEND_NEAREST_NEIGHBORS_SQL = f"""
WITH {_NEAREST_VOTES}
SELECT user_id, {sql.rank()}, movie_id, score, n AS n_neighbors, title
FROM votes JOIN movies USING (movie_id) ANTI JOIN cells USING (user_id, movie_id) WHERE n >= 2 QUALIFY rank <= 10"""


def hybrid_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's nearest-neighbor candidate movies by predicted rating times genre affinity."""
    data = DataFolder(spark, data_dir)
    return neighbor_lists.recommend_hybrid(
        centered_vectors(data.cells()), data.genres()
    ).drop("n_neighbors")


HYBRID_RERANK_SQL = f"""
WITH {_NEAREST_VOTES}, {sql.GENRES}, {sql.affinity_ctes("cells")}
SELECT user_id, {sql.rank()}, movie_id, score
FROM (SELECT user_id, movie_id, votes.score * affinity.score AS score
      FROM votes JOIN affinity USING (user_id, movie_id) ANTI JOIN cells USING (user_id, movie_id))
QUALIFY rank <= 10"""


def neighbor_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies for each list request, using the neighbors above its similarity threshold."""
    data = DataFolder(spark, data_dir)
    catalog = data.catalog()
    recommendations = neighbor_lists.answer_list_requests(
        data.table("list_requests"), centered_vectors(data.cells()), catalog
    )
    return ranking.attach_titles(recommendations, catalog)


NEIGHBOR_LIST_REQUESTS_SQL = f"""
WITH {_CENTERED}, votes AS (
    SELECT request_id, q.user_id, list_size, movie_id, sum(similarity * rating) / sum(similarity) AS score
    FROM list_requests q JOIN pairs USING (user_id) JOIN cells c ON c.user_id = neighbor_id
    WHERE NOT isnan(coalesce(threshold, 0)) AND similarity - greatest(threshold, 0) > 0.0001 GROUP BY ALL)
SELECT request_id, {sql.rank("request_id")}, user_id, movie_id, score, title
FROM votes JOIN movies USING (movie_id) ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= coalesce(list_size, 10)"""


def pooled_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pooled-mean job and return each user's published top 10 held-out movies, with the RMSE."""
    data = DataFolder(spark, data_dir)
    paths = data.path("movies"), data.path("ratings"), data.output("lists")
    return recommend.pooled_cf(
        spark, *paths, pair=(1, 9), similarity_path=data.output("similarities")
    ).read("lists")


POOLED_CF_JOB_SQL = f"""
WITH {sql.CELL_SPLIT}, {sql.MOVIE_MEANS}
SELECT user_id, {sql.rank()}, movie_id, score, rating, title, sqrt(avg(pow(score - rating, 2)) OVER ()) AS rmse
FROM (SELECT *, coalesce(pooled, 0) AS score FROM test LEFT JOIN means USING (movie_id))
LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10"""


def weighted_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the signed similarity-weighted job and return each user's published top 10 unrated movies."""
    data = DataFolder(spark, data_dir)
    return recommend.weighted_cf(
        spark, data.path("movies"), data.path("ratings"), data.output("lists")
    ).read("lists")


WEIGHTED_CF_JOB_SQL = f"""
WITH {sql.EXACT_CELL_SPLIT}, {sql.centered_cosine_ctes("train")}, {sql.weighted_scores_cte("train", "abs(similarity) > 0.0001")},
unrated AS (
    SELECT user_id, movie_id, coalesce(score, 0) AS score FROM (SELECT DISTINCT user_id FROM train) CROSS JOIN movies
    ANTI JOIN train USING (user_id, movie_id) LEFT JOIN votes USING (user_id, movie_id))
{sql.top_titles_query("unrated")}"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized user and movie baselines, which separate user rating bias from movie quality."""
    return baselines.fit_bias_baseline(DataFolder(spark, data_dir).cells())


_BIAS_STEP = """
movies{new} AS MATERIALIZED (SELECT movie_id, count(*) AS n, sum(rating - mu - bias) / (count(*) + 5) AS bias
                             FROM cells JOIN users{old} USING (user_id), overall GROUP BY ALL),
users{new} AS MATERIALIZED (SELECT user_id, count(*) AS n, sum(rating - mu - bias) / (count(*) + 5) AS bias
                            FROM cells JOIN movies{new} USING (movie_id), overall GROUP BY ALL)"""

BIAS_BASELINE_SQL = f"""
WITH {sql.CELLS}, overall AS (SELECT avg(rating) AS mu FROM cells),
     users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM cells),
     {", ".join(_BIAS_STEP.format(old=step, new=step + 1) for step in range(10))}
SELECT 'user' AS kind, user_id AS entity_id, n AS n_cells, mu + bias AS baseline FROM users10, overall
UNION ALL SELECT 'movie', movie_id, n, mu + bias FROM movies10, overall"""
