"""Test that the built-in factor model queries meet their accuracy guarantees at full settings."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from matinee.plans import sql
from matinee.plans.index import QUERIES
from tests.support import rmse, run_duckdb_query, get_reference_sql, write_rows

PAIR_KEYS = ["user_id", "movie_id"]
FACTOR_QUERY_NAMES = [
    *(name for name in QUERIES if "als_" in name),
    "learning_curve_job",
    "recommender_comparison_job",
]


@pytest.fixture(scope="module")
def result(spark, sample):
    """Run the queries concurrently, since query planning dominates the runtime on small tables."""
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query: query(spark, sample).toPandas(), QUERIES[name])
        for name in FACTOR_QUERY_NAMES
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def table(sample):
    return lambda query: run_duckdb_query(query, sample).to_pandas()


def compute_rating_lift(movie_ids, ratings):
    """Return the average of the given movies' mean ratings minus the global mean rating."""
    return (
        ratings.groupby("movie_id").rating.mean()[movie_ids].mean()
        - ratings.rating.mean()
    )


def test_learning_curve(result, table):
    curve = result("learning_curve_job").set_index("train_pct")
    for percent in (20, 50, 80):
        expected = table(
            f"""WITH {sql.CELL_SPLIT.replace("8000", str(100 * percent))}, {sql.MOVIE_MEANS},
                {sql.centered_cosine_ctes("train")}, {sql.weighted_scores_cte("train", "abs(similarity) > 0.0001")}
            SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
                   sqrt(avg(pow(coalesce(pooled, 0) - rating, 2))) AS rmse_pooled,
                   sqrt(avg(pow(coalesce(score, 0) - rating, 2))) AS rmse_weighted,
                   count(n_raters) FILTER (user_id IN (SELECT user_id FROM train)) AS n_scored
            FROM test LEFT JOIN means USING (movie_id) LEFT JOIN votes USING (user_id, movie_id)"""
        )
        np.testing.assert_allclose(
            curve.loc[[percent], expected.columns], expected, rtol=1e-6
        )
    assert 0.5 < curve.rmse_als.min() and curve.rmse_als[80] < min(
        curve.rmse_als[20], 1.5 * curve.rmse_pooled[80]
    )


def test_recommender_comparison_fits_on_training_data_only(
    result, table, sample, tmp_path
):
    users = result("recommender_comparison_job").set_index("user_id").sort_index()
    relevant_by_user = (
        table(f"WITH {sql.ROW_SPLIT} FROM test WHERE rating >= 4")
        .groupby("user_id")
        .movie_id.agg(set)
    )
    assert users.n_relevant.to_dict() == relevant_by_user.map(len).to_dict()

    train_sql = f"WITH {sql.ROW_SPLIT} FROM train"
    for name, table_sql in {
        "ratings": train_sql,
        "movies": "FROM movies",
        "genre_slots": "FROM genre_slots",
    }.items():
        rows = run_duckdb_query(table_sql, sample).to_pylist()
        write_rows(
            tmp_path / f"{name}.parquet", name, [tuple(row.values()) for row in rows]
        )
    for name, query_name in {
        "content": "recommend_content_unseen",
        "neighbor": "recommend_nearest_neighbors",
    }.items():
        recommendations = (
            run_duckdb_query(get_reference_sql(query_name), tmp_path)
            .to_pandas()
            .sort_values("rank")
        )
        recommendations = recommendations.groupby("user_id").movie_id.agg(list)
        assert users[f"{name}_movies"].map(list).tolist() == [
            recommendations.get(user, []) for user in users.index
        ]
    assert (
        compute_rating_lift(np.concatenate(users.als_movies.tolist()), table(train_sql))
        > 0
    )

    gains = 1 / np.log2(np.arange(2, 12))
    for name in ("content", "neighbor", "als"):
        expected = [
            sum(gain for gain, movie in zip(gains, movies) if movie in relevant)
            / gains[: len(relevant)].sum()
            for movies, relevant in zip(users[f"{name}_movies"], relevant_by_user)
        ]
        np.testing.assert_allclose(users[f"{name}_ndcg"], expected)
