"""Tests that multi-step jobs retain intermediate data only for the current step."""

from pathlib import Path

import pytest
from matinee.plans.folder import DataFolder
from matinee.sources import scratch
from matinee.sources.store import Store
from tests.support import collect_sorted_rows
from tests.test_factor_disk import list_shuffle_files


@pytest.fixture
def data(spark, odd):
    return DataFolder(spark, odd)


@pytest.fixture
def n_held(spark, tmp_path_factory, monkeypatch):
    """Return a function that counts the intermediate results created during the test that are still on disk."""
    scratch.shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(shared_dir))

    def list_intermediate_paths():
        return {
            *checkpoint_dir.glob("rdd-*"),
            *shared_dir.glob("matinee/temporary-*/*"),
        }

    initial_paths = list_intermediate_paths()
    return lambda: len(list_intermediate_paths() - initial_paths)


def test_only_persisted_results_remain_after_context_exit(spark, n_held):
    with scratch.temporary_results(spark) as persist_outer:
        with scratch.temporary_results(spark) as persist_inner:
            doubled_df = persist_inner(
                scratch.materialize(spark.range(3)).selectExpr("2 * id AS id")
            )
        assert n_held() == 1
        persisted_df = persist_outer(doubled_df.filter("id > 0"))
    assert n_held() == 1 and collect_sorted_rows(persisted_df) == [(2,), (4,)]


@pytest.fixture
def held_at(n_held, monkeypatch):
    """Return a helper that spies on a function and returns a list recording ``n_held()`` before each call."""

    def spy_on(target, name):
        original, counts = getattr(target, name), []
        monkeypatch.setattr(
            target,
            name,
            lambda *args, **kwargs: counts.append(n_held())
            or original(*args, **kwargs),
        )
        return counts

    return spy_on


def test_publishing_a_table_releases_its_shuffle_files(spark, tmp_path):
    initial_shuffle_files = list_shuffle_files(spark)
    with Store(spark, tmp_path).publish() as version:
        stored_df = version.write("numbers", spark.range(3), bucket_by="id")
    assert not list_shuffle_files(
        spark
    ) - initial_shuffle_files and collect_sorted_rows(stored_df) == [(0,), (1,), (2,)]
