"""Test queries with no SQL equivalent against brute-force results or their error bounds."""

import math

import numpy as np
import pytest

from matinee.operators.baselines import BLEND_FEATURES, Blend
from matinee.operators.segments import taste_clusters
from matinee.plans import sql
from matinee.plans.index import QUERIES
from tests.support import collect_sorted_rows, run_duckdb_query, get_reference_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(query, data_dir):
    return run_duckdb_query(query, data_dir).to_pandas()


def test_approx_matrix_stats_within_tolerance(spark, folder):
    exact_sql = f"""WITH {sql.VALID_RATINGS}, {sql.GENRES}
        SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))
        FROM valid JOIN genres USING (movie_id) GROUP BY ALL ORDER BY genre"""
    estimates = collect_sorted_rows(QUERIES["approx_matrix_stats"](spark, folder))
    for estimate, expected in zip(
        estimates,
        query_to_pandas(exact_sql, folder).itertuples(index=False),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_error_quantiles_within_tolerance(spark, folder):
    predictions = query_to_pandas(
        f"WITH {sql.CELL_SPLIT}, {sql.MOVIE_MEANS} FROM test LEFT JOIN means USING (movie_id)",
        folder,
    )
    quantiles = collect_sorted_rows(QUERIES["approx_error_quantiles"](spark, folder))
    assert len(quantiles) == 10
    for predictor, percent, n, estimate in quantiles:
        errors = np.sort(abs(predictions[predictor].fillna(0) - predictions.rating))
        low = max(math.floor((percent - 0.5) * n / 100), 1)
        high = min(math.ceil((percent + 0.5) * n / 100), n)
        assert n == len(errors)
        assert errors[low - 1] - 1e-12 <= estimate <= errors[high - 1] + 1e-12


def test_user_cluster_assignments_and_distances(spark, folder):
    weights = query_to_pandas(get_reference_sql("user_profiles"), folder).pivot(
        index="user_id", columns="genre", values="weight"
    )
    profiles = weights.fillna(0).to_numpy()
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    actual = QUERIES["taste_clusters"](spark, folder).toPandas().sort_values("user_id")
    centroids = np.array(
        [profiles[actual.segment == segment].mean(axis=0) for segment in range(8)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert actual.user_id.tolist() == weights.index.tolist()
    np.testing.assert_allclose(
        actual.sq_distance,
        sq_distances[np.arange(len(actual)), actual.segment],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        actual.sq_distance_all, ((profiles - profiles.mean(axis=0)) ** 2).sum(axis=1)
    )
    assert (sq_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert actual.sq_distance.sum() < 0.85 * actual.sq_distance_all.sum()


@pytest.mark.parametrize("n_tastes", [1, 2])
def test_clustering_with_fewer_distinct_profiles_than_clusters(spark, n_tastes):
    profiles = spark.range(6).selectExpr(
        "id AS user_id", f"array(1D, double(id % {n_tastes})) AS vector"
    )
    actual = taste_clusters(profiles, width=2).toPandas()
    assert (
        len(actual) == 6
        and actual.segment.nunique() == n_tastes
        and actual.sq_distance.max() < 1e-20
    )


def test_blend_matches_least_squares(spark, folder):
    features = query_to_pandas(
        f"""WITH {sql.CELL_SPLIT}, overall AS (SELECT avg(rating) AS mu FROM train)
        SELECT user_id, movie_id, rating, {sql.SPLIT_BUCKET} < 8000 AS trains, 1.0 AS one,
            coalesce((SELECT avg(rating) FROM train
                      WHERE user_id = c.user_id AND movie_id <> c.movie_id), mu) user_mean,
            coalesce((SELECT avg(rating) FROM train
                      WHERE user_id <> c.user_id AND movie_id = c.movie_id), mu) item_mean,
            coalesce((SELECT avg(h.rating) FROM train r JOIN train h USING (user_id)
                      WHERE r.user_id <> c.user_id AND r.movie_id = c.movie_id), mu) pooled
        FROM cells c, overall ORDER BY user_id, movie_id""",
        folder,
    )
    train = features[features.trains]
    test = features[~features.trains]
    feature_cols = ["one", *BLEND_FEATURES]
    weights = np.linalg.lstsq(train[feature_cols].astype(float), train.rating)[0]
    actual = (
        QUERIES["blend_predictors"](spark, folder)
        .toPandas()
        .sort_values(["user_id", "movie_id"])
    )
    np.testing.assert_allclose(
        actual[["rating", *BLEND_FEATURES]], test[["rating", *BLEND_FEATURES]]
    )
    np.testing.assert_allclose(
        actual.prediction, test[feature_cols].astype(float) @ weights
    )


def test_blend_uses_minimum_norm_weights_for_collinear_features(spark):
    rows = [(x, x, 3.25, 1 + x / 2 + (x == 2)) for x in (1.0, 2.0, 3.5, 4.0)]
    blend = Blend.fit(spark.createDataFrame(rows, [*BLEND_FEATURES, "rating"]))
    expected = np.linalg.lstsq(
        [(1, *row[:3]) for row in rows], [row[3] for row in rows]
    )[0]
    np.testing.assert_allclose(list(vars(blend).values()), expected)
