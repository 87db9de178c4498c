"""Queries that evaluate the recommenders on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import models, studies
from matinee.operators import evaluation, matrix, split, weighted
from matinee.operators.similarity import centered_vectors
from matinee.plans import sql
from matinee.plans.folder import DataFolder
from matinee.sources.scratch import materialize

_SCORED = f"{sql.CELL_SPLIT}, {sql.MOVIE_MEANS}, scored AS (FROM test LEFT JOIN means USING (movie_id))"


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its pooled-mean prediction, or 0 if the movie has no training ratings."""
    scored_df = evaluation.predict_holdout(*DataFolder(spark, data_dir).split_cells())
    return scored_df.selectExpr(
        *matrix.PAIR_KEYS, "rating", "coalesce(pooled, 0) AS prediction"
    )


PREDICT_HOLDOUT_SQL = f"WITH {_SCORED} SELECT user_id, movie_id, rating, coalesce(pooled, 0) AS prediction FROM scored"


def pooled_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error (RMSE) of ``predict_holdout``."""
    return evaluation.rmse(predict_holdout(spark, data_dir))


POOLED_RMSE_SQL = (
    f"SELECT {sql.RMSE} AS rmse, count(*) AS n_scored FROM ({PREDICT_HOLDOUT_SQL})"
)


def weighted_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row of the exact split with its prediction, weighted by signed similarity, and the RMSE."""
    ratings_df = matrix.filter_valid_ratings(DataFolder(spark, data_dir).ratings())
    train_df, test_df = split.sides(materialize(split.split_exact(ratings_df)))
    scored_df = weighted.predict_weighted(
        test_df.drop("ts"), centered_vectors(matrix.cells(train_df))
    )
    return evaluation.with_rmse(scored_df.drop("n_neighbors"))


WEIGHTED_HOLDOUT_RMSE_SQL = f"""
WITH {sql.EXACT_CELL_SPLIT}, {sql.centered_cosine_ctes("train")}, {sql.weighted_scores_cte("train", "abs(similarity) > 0.0001")}
SELECT user_id, movie_id, rating, coalesce(score, 0) AS prediction,
       sqrt(avg(pow(coalesce(score, 0) - rating, 2)) OVER ()) AS rmse
FROM split LEFT JOIN votes USING (user_id, movie_id) WHERE side = 'test'"""


def predictor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error and coverage of five predictors on the same test set."""
    return evaluation.compare_predictors(*DataFolder(spark, data_dir).split_cells())


PREDICTOR_LEADERBOARD_SQL = f"""
WITH {_SCORED}, {sql.binary_cosine_ctes("train")}, {sql.weighted_scores_cte("train", "true")}, predictions AS (
    SELECT 'global_mean' AS predictor, rating, (SELECT avg(rating) FROM train) AS prediction FROM test
    UNION ALL SELECT 'user_mean', rating, (SELECT avg(rating) FROM train WHERE user_id = test.user_id) FROM test
    UNION ALL SELECT 'item_mean', rating, item_mean FROM scored
    UNION ALL SELECT 'pooled', rating, pooled FROM scored
    UNION ALL SELECT 'weighted_binary', rating, score FROM test LEFT JOIN votes USING (user_id, movie_id))
SELECT predictor, count(rating) AS n_test, count(prediction) AS n_covered, {sql.RMSE} AS rmse,
       avg(abs(coalesce(prediction, 0) - rating)) AS mae, {sql.RMSE_COVERED} AS rmse_covered
FROM (SELECT unnest(['global_mean', 'user_mean', 'item_mean', 'pooled', 'weighted_binary']) AS predictor)
LEFT JOIN predictions USING (predictor) GROUP BY ALL"""


def neighbor_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between test coverage and error across neighbour similarity thresholds."""
    return evaluation.threshold_sweep(*DataFolder(spark, data_dir).split_cells())


NEIGHBOR_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CELL_SPLIT}, {sql.centered_cosine_ctes("train")}, levels AS (SELECT unnest([0, 5, 10, 20, 30]) AS threshold_pct),
votes AS (
    SELECT threshold_pct, t.user_id, t.movie_id, sum(similarity * r.rating) / sum(similarity) AS prediction
    FROM test t JOIN pairs USING (user_id) JOIN train r ON r.user_id = neighbor_id AND r.movie_id = t.movie_id
    JOIN levels ON similarity - threshold_pct / 100 > 0.0001 GROUP BY ALL)
SELECT threshold_pct, count(rating) AS n_test, count(prediction) AS n_covered, {sql.RMSE} AS rmse,
       {sql.RMSE_COVERED} AS rmse_covered
FROM levels LEFT JOIN test ON true LEFT JOIN votes USING (threshold_pct, user_id, movie_id) GROUP BY ALL"""


def cross_validated_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold RMSE of the item-mean and pooled-mean predictors with five-fold cross-validation."""
    metrics_df = evaluation.cross_validate(DataFolder(spark, data_dir).cells())
    return metrics_df.select("predictor", "fold", "n_test", "n_covered", "rmse")


CROSS_VALIDATED_RMSE_SQL = f"""
WITH {sql.CELLS}, folded AS (SELECT *, ({sql.SPLIT_BUCKET} // 2000)::INT AS fold FROM cells), rest AS (
    SELECT f.fold, user_id, movie_id, rating, count(*) OVER history AS n, sum(rating) OVER history AS total
    FROM range(5) f(fold) JOIN folded ON folded.fold <> f.fold WINDOW history AS (PARTITION BY f.fold, user_id)),
means AS (SELECT fold, movie_id, avg(rating) AS item_mean, sum(total) / sum(n) AS pooled FROM rest GROUP BY ALL)
SELECT predictor, fold, count(*) AS n_test, count(prediction) AS n_covered, {sql.RMSE} AS rmse
FROM (SELECT folded.fold, rating, unnest(['item_mean', 'pooled']) AS predictor,
             unnest([item_mean, pooled]) AS prediction
      FROM folded LEFT JOIN means USING (fold, movie_id))
GROUP BY ALL"""


def time_ordered_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per 30-day period, predicting each rating from earlier ratings only."""
    return evaluation.time_ordered_backtest(
        matrix.utility_matrix(DataFolder(spark, data_dir).ratings())
    )


TIME_ORDERED_BACKTEST_SQL = f"""
WITH {sql.CELLS}
SELECT floor(ts / 2592000)::BIGINT AS period_no, count(*) AS n_cells, count(prediction) AS n_covered,
       {sql.RMSE} AS rmse, {sql.RMSE_COVERED} AS rmse_covered
FROM (SELECT *, (SELECT avg(rating) FROM cells e WHERE e.movie_id = c.movie_id AND e.ts < c.ts) AS prediction
      FROM cells c WHERE ts IS NOT NULL)
GROUP BY ALL"""


def error_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE bucketed by user and movie training rating counts, including cold-start cases."""
    return evaluation.error_by_history_size(*DataFolder(spark, data_dir).split_cells())


ERROR_BY_HISTORY_SIZE_SQL = f"""
WITH {_SCORED}
SELECT list_max([band FOR band IN [0, 1, 5, 20, 100] IF band <= coalesce(n_history, 0)]) AS user_band,
       list_max([band FOR band IN [0, 1, 5, 20, 100] IF band <= coalesce(n_raters, 0)]) AS movie_band,
       count(*) AS n_test, sqrt(avg(pow(coalesce(item_mean, 0) - rating, 2))) AS rmse_item_mean,
       sqrt(avg(pow(coalesce(pooled, 0) - rating, 2))) AS rmse_pooled
FROM scored LEFT JOIN (SELECT user_id, count(*) AS n_history FROM train GROUP BY ALL) USING (user_id) GROUP BY 1, 2"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of test error for the item-mean and pooled-mean predictors."""
    scored_df = evaluation.predict_holdout(*DataFolder(spark, data_dir).split_cells())
    return evaluation.error_quantiles(scored_df, evaluation.MEAN_PREDICTORS)


def blend_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a blend of the user, movie and pooled means and return its test predictions."""
    data = DataFolder(spark, data_dir)
    return models.train_blend(spark, data.path("ratings"), data.output("blend")).read(
        "predictions"
    )


def content_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user ranking metrics for the genre-based top 10 against highly rated test movies."""
    data = DataFolder(spark, data_dir)
    genre_space = data.genres()
    train_df, test_df = split.sides(
        materialize(split.split_random(data.interactions()))
    )
    profiles_df = materialize(genre_space.profiles(train_df))
    return evaluation.compute_ranking_metrics(
        genre_space.recommend(profiles_df, seen=train_df), profiles_df, test_df
    )


CONTENT_RANKING_QUALITY_SQL = f"""
WITH {sql.ROW_SPLIT}, {sql.GENRES}, {sql.affinity_ctes("train")}, lists AS (
    SELECT user_id, movie_id, {sql.rank()} FROM affinity ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 10)
SELECT user_id, count(*) AS n_relevant, count(rank) AS hits, coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4)
SEMI JOIN profiles USING (user_id) LEFT JOIN lists USING (user_id, movie_id) GROUP BY ALL"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogue movie's genre-based recommendation count with its number of raters."""
    data = DataFolder(spark, data_dir)
    genre_space = data.genres()
    ratings_df = data.interactions()
    return evaluation.compute_movie_exposure(
        genre_space.recommend(genre_space.profiles(ratings_df)),
        ratings_df,
        genre_space.catalog,
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.GENRES}, {sql.affinity_ctes("valid")},
     lists AS (SELECT user_id, movie_id, {sql.rank()} FROM affinity QUALIFY rank <= 10)
SELECT movie_id, count(rank) AS n_lists, min(rank) AS best_rank,
       coalesce(count(rank) / nullif((SELECT count(DISTINCT user_id) FROM lists), 0), 0) AS list_share,
       (SELECT count(DISTINCT user_id) FROM valid WHERE valid.movie_id = movies.movie_id) AS n_raters
FROM movies LEFT JOIN lists USING (movie_id) GROUP BY movies.movie_id"""


def learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of three predictors trained on 20, 50 and 80 percent of the current ratings."""
    data = DataFolder(spark, data_dir)
    return studies.learning_curve(
        spark, data.path("ratings"), data.output("curve")
    ).read("errors")


def recommender_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's genre, neighbourhood and latent-factor top 10 against their highly rated test movies."""
    data = DataFolder(spark, data_dir)
    paths = data.path("movies"), data.path("ratings"), data.output("comparison")
    return studies.compare_recommenders(
        spark, *paths, vocabulary=data.vocabulary()
    ).read("users")
