"""Test disk usage during factor model training and inference."""

from pathlib import Path

import pytest
from matinee.sources import scratch
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings for 100 disjoint communities of 10 users and 10 movies each."""
    pairs = spark.range(10_000).selectExpr(
        "id div 10 AS user_id", "id div 100 * 10 + id % 10 AS movie_id"
    )
    return pairs.selectExpr(
        "*", "double(pmod(xxhash64(user_id, movie_id), 5) + 1) AS rating"
    )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_relay_retains_only_latest_checkpoint(spark):
    def list_checkpoints():
        return list(
            Path(scratch.shared_folder(spark).removeprefix("file:")).glob(
                "matinee/temporary-*"
            )
        )

    df, _ = spark.range(3), list_checkpoints()
    with scratch.relay(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            assert len(list_checkpoints()) == 1
        assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
    assert not list_checkpoints()
