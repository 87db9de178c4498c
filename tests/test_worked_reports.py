"""Test the reports on small inputs against hand-computed values."""

from math import log2, sqrt

import pytest

from matinee.operators import audit, evaluation, similarity, split
from matinee.sources.schemas import SCHEMAS
from tests.support import collect_sorted_rows

CELL_SCHEMA = "user_id bigint, movie_id bigint, rating double"
RECOMMENDATION_SCHEMA = "user_id bigint, rank int, movie_id bigint"
SECONDS_PER_DAY = 86_400


def assert_close(df, expected):
    assert collect_sorted_rows(df) == [pytest.approx(row) for row in expected]


def test_centered_cosine_is_stable_for_near_constant_ratings(spark):
    ratings_by_user = {1: [3.3, 3.3000001, 3.3], 2: [1.0, 5.0, 2.0]}
    rows = [
        (user, movie, rating)
        for user, ratings in ratings_by_user.items()
        for movie, rating in enumerate(ratings)
    ]
    pairs = similarity.find_similar_pairs(
        similarity.centered_vectors(spark.createDataFrame(rows, CELL_SCHEMA))
    )
    # The mean-centered vectors are proportional to (-1, 2, -1) and (-5, 7, -2).
    assert_close(pairs, [(1, 2, 3, 21 / sqrt(6 * 78))])


def test_audit_counts_data_quality_issues(spark):
    rows = [
        (1, 1, 4.0, 1),
        (1, 1, 4.0, 1),
        (1, 1, 0.0, 2),
        (2, 9, 7.0, None),
        (None, 1, 3.0, 1),
        (3, None, None, 1),
    ]
    actual = audit.audit_ratings(
        spark.createDataFrame(rows, SCHEMAS["ratings"]),
        spark.sql("SELECT 1L AS movie_id"),
    )
    assert {
        finding: (n_rows, n_users) for finding, n_rows, n_users in actual.collect()
    } == {
        "all": (6, 3),
        "null_user": (1, 0),
        "null_movie": (1, 1),
        "null_rating": (1, 1),
        "null_ts": (1, 1),
        "bad_rating": (1, 1),
        "zero_rating": (1, 1),
        "uncatalogued": (1, 1),
        "exact_repeat": (1, 1),
        "repeated_pair": (2, 1),
    }


def test_backtest_uses_only_strictly_earlier_ratings(spark):
    rows = [
        (1, 7, 2.0, 10),
        (2, 7, 4.0, 10),
        (3, 7, 5.0, 20),
        (4, 7, 1.0, 30 * SECONDS_PER_DAY),
        (4, 8, 3.0, 31 * SECONDS_PER_DAY),
    ]
    actual = evaluation.time_ordered_backtest(
        spark.createDataFrame(rows, SCHEMAS["ratings"])
    )
    second_period_error = 11 / 3 - 1
    assert_close(
        actual,
        [
            (0, 3, 1, sqrt((4 + 16 + 4) / 3), 2),
            (1, 2, 1, sqrt((second_period_error**2 + 9) / 2), second_period_error),
        ],
    )


def test_cross_validation_uses_out_of_fold_predictions(spark):
    folds = split.with_folds(
        spark.range(20).selectExpr("id AS user_id", "7L AS movie_id"), n_folds=2
    ).toPandas()
    (user_a, user_b, *_), (user_c, *_) = folds.groupby("fold").user_id.agg(list)
    ratings = spark.createDataFrame(
        [(user_a, 7, 1.0), (user_b, 7, 2.0), (user_c, 7, 5.0)], CELL_SCHEMA
    )
    actual = evaluation.cross_validate(ratings, n_folds=2).where(
        "predictor = 'item_mean'"
    )
    assert_close(
        actual.select("fold", "n_test", "rmse", "mae"),
        [(0, 2, sqrt((16 + 9) / 2), 3.5), (1, 1, 3.5, 3.5)],
    )


def test_movie_exposure(spark):
    recommendations = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 20), (2, 1, 10)], RECOMMENDATION_SCHEMA
    )
    ratings = spark.createDataFrame(
        [(1, 30, 4.0), (1, 30, 2.0), (2, 30, 1.0), (2, 20, 5.0)], CELL_SCHEMA
    )
    actual = evaluation.compute_movie_exposure(
        recommendations, ratings, spark.range(10, 40, 10).toDF("movie_id")
    )
    assert collect_sorted_rows(actual) == [
        (10, 2, 1, 1.0, 0),
        (20, 1, 2, 0.5, 1),
        (30, 0, None, 0.0, 2),
    ]


def test_ndcg(spark):
    recommendations = spark.createDataFrame(
        [(1, 2, 20), (1, 1, 10), (3, 1, 10)], RECOMMENDATION_SCHEMA
    )
    relevant = spark.createDataFrame(
        [(1, 20), (1, 30), (1, 40), (2, 10)], "user_id bigint, movie_id bigint"
    )
    rank_2_discount = 1 / log2(3)
    assert collect_sorted_rows(
        evaluation.compare_recommendations({"only": recommendations}, relevant, k=2)
    ) == [
        (1, 3, [10, 20], pytest.approx(rank_2_discount / (1 + rank_2_discount))),
        (2, 1, [], 0),
    ]
