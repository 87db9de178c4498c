"""Test the batch jobs with CSV input and the CLI, including reruns and failure recovery. Inputs are synthetic."""

import json

import pytest

from matinee import cli
from matinee.jobs import list_upkeep
from matinee.operators import catalog, matrix, similarity
from matinee.plans.folder import DataFolder
from matinee.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
    get_reference_sql,
)


def stop(*_, **__):
    raise RuntimeError("stopped")


@pytest.fixture
def data(spark, odd):
    return DataFolder(spark, odd)


@pytest.fixture
def csv_paths(tmp_path):
    movies = [
        f'{movie},"Movie, No. {movie}",{"Drama" if movie % 2 else "Action|War"}'
        for movie in range(1, 13)
    ]
    ratings = [
        f"{u},{m},{1 + u * m % 5},{u}"
        for u in range(1, 9)
        for m in range(1, 11)
        if (u + m) % 4
    ]
    for name, lines in {
        "movies": ["movieId,title,genres", *movies],
        "ratings": ["userId,movieId,rating,timestamp", *ratings, "1,2,eleven,3"],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text("\n".join(lines))
    return str(tmp_path / "movies"), str(tmp_path / "ratings"), str(tmp_path / "output")


@pytest.mark.parametrize(
    "job, options, reported",
    [
        ("content-based", [], {}),
        (
            "content-threshold",
            ["--pair", "1", "99"],
            {"genre_matrix": [13, 19], "pair_score": None},
        ),
        ("weighted-cf", ["--rule", "above"], {"rating_matrix": [9, 11], "n_test": 12}),
        (
            "weighted-cf",
            ["--fraction", "0.5", "--pair", "1", "99"],
            {"n_test": 30, "pair_prediction": 0},
        ),
    ],
)
def test_cli_runs_recommender_jobs(
    spark, csv_paths, capsys, monkeypatch, job, options, reported
):
    monkeypatch.setattr(cli, "job_session", lambda name: spark)
    cli.main([job, *csv_paths, "--k", "2", "--users", "1", "3", *options])
    assert json.loads(capsys.readouterr().out).items() >= reported.items()
    recommendations = collect_sorted_rows(Store(spark, csv_paths[2]).read("lists"))
    assert [row[:2] for row in recommendations] == [(1, 1), (1, 2), (3, 1), (3, 2)]
    assert all(
        title == f"Movie, No. {movie}" for _, _, movie, _, title in recommendations
    )


@pytest.fixture
def report_of(spark, capsys, monkeypatch):
    def run_cli(*args) -> dict:
        cli.main(args)
        return json.loads(capsys.readouterr().out)

    monkeypatch.setattr(cli, "job_session", lambda name: spark)
    return run_cli


def test_cli_sets_train_fraction(spark, csv_paths, report_of):
    assert (
        report_of("inspect-matrix", *csv_paths[1:], "--fraction", "1")["n_train"] == 60
    )
    assert report_of("pooled-cf", *csv_paths, "--fraction", "0")["n_test"] == 60
    assert (
        report_of(
            "als-holdout", *csv_paths[1:], "--fraction", "1", "--iterations", "1"
        )["rmse"]
        is None
    )
    report_of("content-based", *csv_paths, "--fraction", "0")
    assert Store(spark, csv_paths[2]).read("lists").count() == 0


def test_weighted_cf_job_reports_rmse(data, odd, tmp_path, report_of):
    report = report_of(
        "weighted-cf",
        data.path("movies"),
        data.path("ratings"),
        str(tmp_path),
        "--evaluate",
    )
    assert report["rmse"] == pytest.approx(
        run_duckdb_query(get_reference_sql("weighted_holdout_rmse"), odd)["rmse"][
            0
        ].as_py()
    )


def test_cli_runs_evaluation_jobs(spark, csv_paths, report_of):
    fast_args = "--rank", "2", "--iterations", "1"
    curve = report_of(
        "learning-curve",
        *csv_paths[1:],
        *fast_args,
        "--train-percents",
        "100",
        "--pair",
        "1",
        "3",
    )
    assert [
        (row["n_train"], row["n_test"], row["rmse_als"]) for row in curve["errors"]
    ] == [(60, 0, None)]
    full_train_report = report_of(
        "weighted-cf", *csv_paths, "--fraction", "1", "--pair", "1", "3"
    )
    assert curve["pair_predictions"] == {
        "100": pytest.approx(full_train_report["pair_prediction"])
    }
    comparison = report_of(
        "compare-recommenders", *csv_paths, *fast_args, "--k", "3", "--fraction", "0.5"
    )
    users = Store(spark, csv_paths[2]).read("users").toPandas()
    assert comparison["mean_ndcg"]["content"] == pytest.approx(
        users.content_ndcg.mean()
    )
    assert users.content_movies.map(len).max() == 3


def test_recommendation_refresh_is_atomic_and_idempotent(
    spark, data, tmp_path, monkeypatch
):
    def refresh():
        return list_upkeep.refresh_lists(
            spark, data.path("movie_edits"), data.path("rating_feed"), tmp_path
        )

    initial_version = list_upkeep.publish_lists(
        spark, data.path("movies"), data.path("ratings"), tmp_path
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(list_upkeep, "list_changes", stop)
        refresh()
    assert Store(spark, tmp_path).current().tables == initial_version.tables
    first_refresh = refresh()
    second_refresh = refresh()
    assert_same_rows(second_refresh.read("lists"), first_refresh.read("lists"))
    assert [
        version.read("changes").select("outcome").distinct().count()
        for version in (first_refresh, second_refresh)
    ] == [4, 1]


@pytest.mark.parametrize("solver", [[], ["--mllib"]])
def test_cli_sets_model_hyperparameters(csv_paths, report_of, solver):
    report = report_of(
        "als-train", *csv_paths[1:], "--rank", "2", "--iterations", "1", *solver
    )
    assert report["settings"] == {
        "rank": 2,
        "iterations": 1,
        "regularization": 0.01,
        "seed": 0,
    }
