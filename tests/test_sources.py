"""Test reading CSV and text files and publishing table versions. File contents are synthetic."""

from types import SimpleNamespace

import pytest

from matinee.operators.grid import map_blocks
from matinee.sources import scratch, store
from matinee.sources.store import Store
from matinee.sources.tables import read_catalog, read_movies, read_ratings
from tests.support import collect_sorted_rows


def test_ratings_csv_maps_columns_by_header_and_nulls_malformed_values(spark, tmp_path):
    path = tmp_path / "ratings.txt"
    path.write_text(
        "movieId,note,userId,rating,timestamp\n7,x,6000000001,3.5,10\n8,y,u2,4,\n"
    )
    ratings = read_ratings(spark, str(path))
    assert collect_sorted_rows(ratings) == [
        (None, 8, 4.0, None),
        (6000000001, 7, 3.5, 10),
    ]
    assert ratings.count() == 2


def test_missing_header_column_raises(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("member,movieId,rating,timestamp\n1,2,3,4\n")
    with pytest.raises(ValueError, match="lacks userId"):
        read_ratings(spark, str(tmp_path))


def test_catalog_csv_parses_quoted_fields_and_merges_duplicate_movies(spark, tmp_path):
    records = [
        '1,"Gamma ""G"", II",Drama|War',
        '2,"two\nlines\\",',
        "3,Old,War",
        "x,Bad,War",
        "3,New,Action",
    ]
    (tmp_path / "movies.csv").write_text("\n".join(["movieId,title,genres", *records]))
    assert collect_sorted_rows(read_catalog(spark, str(tmp_path))) == [
        (1, 'Gamma "G", II', ["Drama", "War"]),
        (2, "two\nlines\\", [""]),
        (3, "New", ["Action", "War"]),
    ]


def test_reads_partitioned_parquet_directory_without_extension(spark, tmp_path):
    df = spark.sql(
        "VALUES (1L, 2L, 3D, 4L, 'a') AS t(user_id, movie_id, rating, ts, day)"
    )
    df.write.partitionBy("day").parquet(str(tmp_path / "log"))
    assert collect_sorted_rows(read_ratings(spark, str(tmp_path / "log"))) == [
        (1, 2, 3.0, 4)
    ]


def test_failed_write_is_not_committed(spark, tmp_path):
    versioned_store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        versioned_store.read("numbers")
    with versioned_store.publish(run="first") as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(RuntimeError), versioned_store.publish(run="second") as version:
        version.write("numbers", spark.range(5))
        raise RuntimeError("stopped")
    assert (
        versioned_store.read("numbers").count(),
        versioned_store.current().report,
    ) == (2, {"run": "first"})
    with versioned_store.publish() as version:
        version.append("numbers", spark.range(1))
    assert collect_sorted_rows(versioned_store.read("numbers")) == [(0,), (0,), (1,)]


@pytest.mark.parametrize("n_keys, n_folders", [(3, 2), (300, 3)])
def test_upsert_keeps_latest_row_and_rewrites_base_only_when_small(
    spark, tmp_path, monkeypatch, n_keys, n_folders
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 2)
    versioned_store, expected = Store(spark, tmp_path), {}
    for step, keys in enumerate([range(n_keys), (1, 3), (1, 2), (0, 4), (4,)]):
        with versioned_store.publish() as version:
            version.upsert(
                "rows",
                spark.createDataFrame(
                    [(step, key) for key in keys], "step int, key int"
                ),
                ["key"],
            )
        expected |= dict.fromkeys(keys, step)
        assert collect_sorted_rows(versioned_store.read("rows")) == sorted(
            (step, key) for key, step in expected.items()
        )
    assert len(versioned_store.current().tables["rows"]["folders"]) == n_folders
    assert collect_sorted_rows(
        versioned_store.current().read(
            "rows", among=spark.sql("VALUES (2), (4) AS t(key)")
        )
    ) == [(2, 2), (4, 4)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_appends_are_compacted_by_generation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 3)
    for number in range(13):
        with Store(spark, tmp_path).publish() as version:
            version.append("numbers", spark.range(number, number + 1))
    assert version.tables["numbers"]["generations"] == [2, 1, 0]
    assert collect_sorted_rows(Store(spark, tmp_path).read("numbers")) == [
        (number,) for number in range(13)
    ]


def test_operators_leave_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    blocks = scratch.materialize_to_parquet(
        session.range(3).selectExpr("0 AS block"), "blocks"
    )
    assert map_blocks(blocks, 1, lambda rows: [(rows.block,)], "block int").count() == 3
    assert session.conf.getAll == original_conf


def test_tables_round_trip_through_csv(spark, sample, tmp_path):
    ratings = read_ratings(spark, f"{sample}/ratings.parquet").filter(
        "NOT isnan(rating)"
    )
    path = str(tmp_path / "log")
    ratings.toDF("userId", "movieId", "rating", "timestamp").write.csv(
        path, header=True
    )
    assert collect_sorted_rows(read_ratings(spark, path)) == collect_sorted_rows(
        ratings
    )
    movies = read_movies(spark, f"{sample}/movies.parquet").fillna("")
    path = str(tmp_path / "movies")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    movies.toDF("movieId", "title", "genres").write.csv(
        path, header=True, escape='"', **whitespace_options
    )
    assert collect_sorted_rows(read_movies(spark, path)) == collect_sorted_rows(movies)
