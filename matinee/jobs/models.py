"""Jobs that train, evaluate, update and serve models."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numeric import root_mean_square
from matinee.operators import als, matrix, split
from matinee.operators.baselines import Blend, build_blend_features
from matinee.operators.factor_lists import FactorLists
from matinee.operators.factor_model import AlsSettings, FactorModel
from matinee.operators.means import MeanModel
from matinee.operators.ranking import DEFAULT_LIST_SIZE, UserFilter, attach_titles
from matinee.operators.skew import skew_safe_join
from matinee.sources.lines import fingerprint
from matinee.sources.scratch import materialize, temporary_results
from matinee.sources.store import Store, Version
from matinee.sources.tables import read_catalog, read_ratings


def train_als(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    settings: AlsSettings = AlsSettings(),
    current: bool = False,
    mllib: bool = False,
) -> Version:
    """Fit an ALS model on all valid ratings, or only the latest per pair if ``current``, and save its ``factors``."""
    ratings = read_ratings(spark, ratings_path)
    fit = als.fit_with_mllib if mllib else als.fit
    with Store(spark, output).publish() as version, temporary_results(spark):
        fit(
            matrix.cells(ratings) if current else matrix.to_interactions(ratings),
            settings,
        ).save(version)
    return version


def als_holdout(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    settings: AlsSettings = AlsSettings(),
    fraction: float = 0.8,
) -> Version:
    """Fit ALS on the training set, write the holdout ``predictions`` and report train and test RMSE."""
    ratings = _load_train_test_split(spark, ratings_path, fraction, settings.seed)
    model = als.fit(split.sides(ratings)[0], settings)
    predictions = materialize(model.predict(ratings))
    metrics = predictions.agg(
        root_mean_square("if(side = 'test', prediction - rating, NULL)").alias("rmse"),
        root_mean_square("if(side = 'train', prediction - rating, NULL)").alias(
            "train_rmse"
        ),
    )
    metrics = metrics.first().asDict()
    with Store(spark, output).publish(**metrics) as version:
        metric_columns = {
            name: F.lit(value).cast("double") for name, value in metrics.items()
        }
        version.write(
            "predictions", split.sides(predictions)[1].withColumns(metric_columns)
        )
    return version


def als_grid_search(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    ranks: Sequence[int] = (10, 70),
    regularizations: Sequence[float] = (0.01, 0.1),
    iterations: int = 20,
    fraction: float = 0.8,
    seed: int = 0,
) -> Version:
    """Run a grid search over rank and regularization on a single train/test split.

    ``results`` flags the model with the lowest RMSE, breaking ties by lowest rank, then lowest regularization.
    """
    grid = [
        AlsSettings(rank, iterations, reg_param, seed)
        for rank in ranks
        for reg_param in regularizations
    ]
    with temporary_results(spark) as persist_result:
        train, test = split.sides(
            _load_train_test_split(spark, ratings_path, fraction, seed)
        )
        global_mean = train.selectExpr("avg(rating)").first()[0] or 0.0
        results = persist_result(
            reduce(
                DataFrame.union,
                (
                    _evaluate_grid_model(model, test, global_mean)
                    for model in als.fit_grid(train, grid)
                ),
            )
        )
    best = results.orderBy("rmse", "rank", "regularization").first()
    is_best = (F.col("rank") == best.rank) & (
        F.col("regularization") == best.regularization
    )
    with Store(spark, output).publish(best=best.asDict()) as version:
        version.write("results", results.withColumn("is_best", is_best))
    return version


def als_recommend(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    model_path: str,
    output: str,
    *,
    k: int = DEFAULT_LIST_SIZE,
    users: UserFilter = None,
    recall: float = 1.0,
    panel_size: int = 1_000,
) -> Version:
    """Publish each user's top-k unrated movies from a saved model as ``lists``; approximate if ``recall`` < 1."""
    catalog = read_catalog(spark, movies_path)
    ratings = matrix.to_interactions(read_ratings(spark, ratings_path))
    recommender = FactorLists(
        FactorModel.load(Store(spark, model_path).current()), catalog, ratings, users
    )
    recommendations = (
        recommender.exact(k)
        if recall >= 1
        else recommender.approximate(k, recall, panel_size)
    )
    with Store(spark, output).publish() as version:
        version.write("lists", attach_titles(recommendations, catalog))
    return version


def als_fold_in(spark: SparkSession, feed_path: str, model_path: str) -> Version:
    """Fold the feed's new users into a saved model, leaving existing factors unchanged.

    The ``folded_in`` table contains the ratings that were used, with the updated model's predictions.
    """
    store = Store(spark, model_path)
    model = FactorModel.load(store.current())
    with store.publish() as version, temporary_results(spark):
        ratings = materialize(
            als.get_new_user_ratings(
                model, matrix.cells(read_ratings(spark, feed_path))
            )
        )
        new_user_model = als.solve_factors(model, als.RatingBlocks(ratings), "user")
        rating_counts = new_user_model.factors.selectExpr(
            "entity_id AS user_id", "n_ratings AS n_used"
        )
        used_ratings = skew_safe_join(ratings, rating_counts, "user_id").select(
            *matrix.PAIR_KEYS, "rating", "n_used"
        )
        new_user_model.save_changes(version)
        version.write("folded_in", FactorModel.load(version).predict(used_ratings))
    return version


def als_warm_refresh(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    model_path: str,
    output: str,
    *,
    iterations: int = 5,
) -> Version:
    """Warm-start ALS from a saved model and train on the latest ratings across the log and the feed.

    Each iteration is published to ``output``, so an interrupted run with the same inputs resumes after the
    last completed one. The report tracks progress in ``iterations_done``.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    base_version = Store(spark, model_path).current()
    store = Store(spark, output)
    inputs = [
        base_version.folder,
        fingerprint(spark, ratings_path),
        fingerprint(spark, feed_path),
    ]
    version, iterations_done = store.latest(), 0
    if version and version.report.get("inputs") == inputs:
        base_version = version
        iterations_done = version.report["iterations_done"]
    if iterations_done >= iterations:
        return version
    model = FactorModel.load(base_version)
    ratings = matrix.cells(
        read_ratings(spark, ratings_path).union(read_ratings(spark, feed_path))
    )
    with temporary_results(spark):
        blocks = als.RatingBlocks(ratings)
        for iteration in range(iterations_done + 1, iterations + 1):
            with store.publish(
                inputs=inputs, iterations_done=iteration
            ) as version, temporary_results(spark):
                model = als.resume_training(model, blocks).save(version)
    return version


def train_means(spark: SparkSession, ratings_path: str, output: str) -> Version:
    """Fit and save a ``MeanModel`` on the latest ratings, for use by the pooled and movie-mean predictors."""
    with Store(spark, output).publish() as version:
        MeanModel.save(matrix.cells(read_ratings(spark, ratings_path)), version)
    return version


def train_blend(
    spark: SparkSession, ratings_path: str, output: str, *, seed: int = 0
) -> Version:
    """Fit a blend of the mean predictors, and write its ``weights`` and holdout ``predictions``."""
    ratings = materialize(
        split.split_random(matrix.cells(read_ratings(spark, ratings_path)), seed=seed)
    )
    train, test = split.sides(materialize(build_blend_features(ratings)))
    blend = Blend.fit(train)
    weight_columns = [
        F.lit(weight).alias(name) for name, weight in asdict(blend).items()
    ]
    with Store(spark, output).publish(weights=asdict(blend)) as version:
        version.write("weights", spark.range(0, 1, 1, 1).select(weight_columns))
        version.write("predictions", blend.predict(test))
    return version


def _evaluate_grid_model(
    model: FactorModel, test: DataFrame, global_mean: float
) -> DataFrame:
    with temporary_results(test.sparkSession) as persist_result:
        metrics = model.predict(test).agg(
            F.lit(model.settings.rank).alias("rank"),
            F.lit(model.settings.regularization).alias("regularization"),
            F.expr("count(*) AS n_scored"),
            root_mean_square(f"{global_mean}D - rating").alias("baseline_rmse"),
            root_mean_square("prediction - rating").alias("rmse"),
        )
        return persist_result(metrics)


def _load_train_test_split(
    spark: SparkSession, ratings_path: str, fraction: float, seed: int
) -> DataFrame:
    return materialize(
        split.split_fraction(
            matrix.to_interactions(read_ratings(spark, ratings_path)), fraction, seed
        )
    )
