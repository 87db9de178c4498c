"""Evaluation of predictions and ranked lists against held-out ratings.

A null prediction means that the predictor doesn't *cover* the pair. The ``rmse`` and ``mae`` report
columns count it as a prediction of 0, and ``rmse_covered`` excludes it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import SECONDS_PER_DAY, floor_div, root_mean_square
from matinee.operators.matrix import PAIR_KEYS
from matinee.operators.means import MeanModel
from matinee.operators.neighbors import OVERLAP_RULE, NeighborRule
from matinee.operators.similarity import binary_vectors, centered_vectors
from matinee.operators.split import with_folds
from matinee.operators.weighted import weighted_ratings
from matinee.sources.scratch import materialize

MEAN_PREDICTORS = ["item_mean", "pooled"]
HISTORY_SIZE_BINS = (0, 1, 5, 20, 100)


def rmse(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Return one row with the ``rmse`` of the non-null predictions and their count, ``n_scored``."""
    return scored.agg(
        root_mean_square(f"{prediction_col} - rating").alias("rmse"),
        F.count(prediction_col).alias("n_scored"),
    )


def with_rmse(scored: DataFrame) -> DataFrame:
    """Add the overall ``rmse`` to every scored row."""
    scored = materialize(scored)
    return scored.withColumn("rmse", rmse(scored).select("rmse").scalar())


def error_report(
    scored: DataFrame, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage and error metrics for several prediction columns, one row per ``predictor`` and group."""
    report_exprs = ", ".join(
        f"""struct('{name}' AS predictor, count(*) AS n_test, count({name}) AS n_covered,
                   sqrt(avg(pow(nvl({name}, 0) - rating, 2))) AS rmse, avg(abs(nvl({name}, 0) - rating)) AS mae,
                   sqrt(avg(pow({name} - rating, 2))) AS rmse_covered)"""
        for name in predictors
    )
    return (
        scored.groupBy(*by)
        .agg(F.expr(f"array({report_exprs}) AS reports"))
        .selectExpr(*by, "inline(reports)")
    )


def predict_holdout(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``MeanModel`` predictions to the held-out cells. No pair may be in both ``train`` and ``test``."""
    return MeanModel.fit(train).predict(test, own_rating="NULL")


def compare_predictors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the ``error_report`` for four mean predictors and the predictor weighted by binary similarity."""
    scored = predict_holdout(
        train,
        weighted_ratings(
            test, binary_vectors(train), {"weighted_binary": OVERLAP_RULE}
        ),
    )
    scored = scored.withColumn("global_mean", train.selectExpr("avg(rating)").scalar())
    return error_report(
        scored, ["global_mean", "user_mean", *MEAN_PREDICTORS, "weighted_binary"]
    )


def threshold_sweep(
    train: DataFrame,
    test: DataFrame,
    threshold_pcts: Sequence[int] = (0, 5, 10, 20, 30),
) -> DataFrame:
    """Compute the weighted predictor's coverage and error at each neighbour similarity threshold."""
    rules = {
        f"above_{pct:d}": NeighborRule("above", pct / 100) for pct in threshold_pcts
    }
    report = error_report(
        weighted_ratings(test, centered_vectors(train), rules), list(rules)
    )
    return report.selectExpr(
        "int(split_part(predictor, '_', 2)) AS threshold_pct",
        "n_test",
        "n_covered",
        "rmse",
        "rmse_covered",
    )


def cross_validate(cells: DataFrame, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Run k-fold cross-validation of the mean predictors, reporting errors per fold. All folds share one query plan."""
    cells_with_fold = materialize(with_folds(cells, n_folds, seed))
    other_folds_expr = (
        f"explode(array_remove(sequence(0, {n_folds - 1:d}), fold)) AS fold"
    )
    model = MeanModel.fit(
        cells_with_fold.selectExpr(*PAIR_KEYS, "rating", other_folds_expr), by=["fold"]
    )
    return error_report(
        model.predict(cells_with_fold, own_rating="NULL"), MEAN_PREDICTORS, by=["fold"]
    )


def error_by_history_size(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the mean predictors' errors, binned by the user's and the movie's number of training cells."""

    def bin_sql(count_col: str) -> str:
        return (
            f"array_max(filter(array{HISTORY_SIZE_BINS}, band -> band <= {count_col}))"
        )

    binned = predict_holdout(train, test).groupBy(
        F.expr(f"{bin_sql('n_history')} AS user_band"),
        F.expr(f"{bin_sql('n_raters')} AS movie_band"),
    )
    errors = (
        root_mean_square(f"nvl({name}, 0) - rating").alias(f"rmse_{name}")
        for name in MEAN_PREDICTORS
    )
    return binned.agg(F.expr("count(*) AS n_test"), *errors)


def error_quantiles(
    scored: DataFrame,
    predictors: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each predictor's absolute error, using mergeable sketches with 0.1% rank error."""
    stack_args = ", ".join(
        f"'{name}', abs(nvl({name}, 0) - rating)" for name in predictors
    )
    errors = scored.selectExpr(
        f"stack({len(predictors)}, {stack_args}) AS (predictor, error)"
    )
    aggregated = errors.groupBy("predictor").agg(
        F.expr("count(*) AS n_test"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("error", [pct / 100 for pct in percentiles], 1_000).alias(
            "abs_error"
        ),
    )
    quantiles = aggregated.selectExpr(
        "predictor", "n_test", "inline(arrays_zip(pct, abs_error))"
    )
    return quantiles.select("predictor", "pct", "n_test", "abs_error")


def time_ordered_backtest(
    timestamped_cells: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compute the error per period of predicting each cell by the mean of its movie's strictly earlier cells.

    Cells are pre-aggregated per movie and second. Running sums then cover the seconds of one period
    and the periods of one movie, so window size is bounded by the time range, not by the number of raters.
    """
    per_second = (
        timestamped_cells.filter("ts IS NOT NULL")
        .groupBy("movie_id", "ts")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS total"),
            F.expr("var_pop(rating) AS variance"),
        )
        .withColumn("period_no", floor_div("ts", period_days * SECONDS_PER_DAY))
    )
    per_second = materialize(
        _with_prior_sums(per_second, "movie_id, period_no", "ts", "recent")
    )
    per_period = per_second.groupBy("movie_id", "period_no").agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) AS total")
    )
    per_period = _with_prior_sums(per_period, "movie_id", "period_no", "past").drop(
        "n", "total"
    )
    predictions = per_second.join(per_period, ["movie_id", "period_no"]).selectExpr(
        "*", "try_divide(recent_total + past_total, recent_n + past_n) AS prediction"
    )
    errors = predictions.selectExpr(
        "period_no",
        "n",
        "prediction",
        "n * (pow(nvl(prediction, 0) - total / n, 2) + variance) AS squared",
    )
    return errors.groupBy("period_no").agg(
        F.expr("sum(n) AS n_cells"),
        F.expr("sum(nvl2(prediction, n, 0)) AS n_covered"),
        F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
        F.expr(
            "sqrt(sum(nvl2(prediction, squared, NULL)) / sum(nvl2(prediction, n, NULL))) AS rmse_covered"
        ),
    )


def _with_prior_sums(
    sums: DataFrame, partition_by: str, order_by: str, prefix: str
) -> DataFrame:
    window = f"(PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_sum_exprs = (
        f"coalesce(sum({name}) OVER {window}, 0) AS {prefix}_{name}"
        for name in ("n", "total")
    )
    return sums.selectExpr("*", *prior_sum_exprs)


def get_liked_movies(test: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Return the distinct (user, movie) pairs with any held-out rating of at least ``min_rating``."""
    return test.filter(F.col("rating") >= min_rating).select(*PAIR_KEYS).distinct()


def compare_recommendations(
    recommendations_by_name: dict[str, DataFrame], liked: DataFrame, k: int
) -> DataFrame:
    """Return ``n_relevant`` for each user in ``liked``, plus ``<name>_movies`` and ``<name>_ndcg`` for each list.

    ``liked`` comes from ``get_liked_movies``. A liked movie gains ``1 / log2(rank + 1)``, and the sum is
    divided by the ideal DCG at ``k``. A user without a list gets an empty array and an NDCG of 0.
    """
    tagged_lists = (
        df.select(*PAIR_KEYS, "rank", F.lit(name).alias("list"))
        for name, df in recommendations_by_name.items()
    )
    gains = reduce(DataFrame.union, tagged_lists).join(
        liked.withColumn("gain", F.lit(1.0)), PAIR_KEYS, "left"
    )
    results = gains.groupBy("user_id").pivot("list", list(recommendations_by_name))
    results = results.agg(
        F.expr("sort_array(collect_list(struct(rank, movie_id))).movie_id AS movies"),
        F.expr("sum(gain / log2(rank + 1)) AS gain"),
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_relevant, {k:d})), 0D, (gain, rank) -> gain + 1 / log2(rank + 1))"
    users = liked.groupBy("user_id").agg(F.expr("count(*) AS n_relevant"))
    return users.join(results, "user_id", "left").selectExpr(
        *users.columns,
        *(
            f"coalesce({name}_movies, array()) AS {name}_movies"
            for name in recommendations_by_name
        ),
        *(
            f"coalesce({name}_gain, 0) / {ideal_dcg} AS {name}_ndcg"
            for name in recommendations_by_name
        ),
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    users: DataFrame,
    test: DataFrame,
    min_rating: float = 4.0,
) -> DataFrame:
    """Compute the hit count and reciprocal rank for each of ``users`` who liked a held-out movie."""
    liked_by_user = (
        get_liked_movies(test, min_rating)
        .join(recommendations.select(*PAIR_KEYS, "rank"), PAIR_KEYS, "left")
        .groupBy("user_id")
    )
    metrics = liked_by_user.agg(
        F.expr("count(*) AS n_relevant"),
        F.expr("count(rank) AS hits"),
        F.expr("coalesce(1D / min(rank), 0) AS reciprocal_rank"),
    )
    return metrics.join(users, "user_id", "left_semi")


def compute_movie_exposure(
    recommendations: DataFrame, interactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute how often each catalogue movie is recommended, its best rank and its number of raters."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.expr("count(*) AS n_lists"),
        F.expr("min(rank) AS best_rank"),
        F.expr("count_if(rank = 1) AS n_firsts"),
    )
    exposure = materialize(exposure)
    rater_counts = interactions.groupBy("movie_id").agg(
        F.expr("count(DISTINCT user_id) AS n_raters")
    )
    movies = (
        catalog.select("movie_id")
        .join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
    )
    return movies.withColumn(
        "all_lists", exposure.selectExpr("sum(n_firsts)").scalar()
    ).selectExpr(
        "movie_id",
        "coalesce(n_lists, 0) AS n_lists",
        "best_rank",
        "coalesce(n_lists / all_lists, 0) AS list_share",
        "coalesce(n_raters, 0) AS n_raters",
    )
