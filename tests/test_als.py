"""Tests for the ALS model: its equations, its accuracy, and the jobs that save, extend and serve it."""

from dataclasses import replace

import numpy as np
import pytest
from matinee.operators import grid
from matinee.operators.search import find_top_matches
from matinee.plans.folder import DataFolder
from tests.support import rmse, collect_sorted_rows


@pytest.fixture(scope="module")
def data(spark, odd):
    return DataFolder(spark, odd)


def test_half_step_does_not_reshuffle_cached_ratings(spark):
    df = spark.range(100).selectExpr("int(id % 5) AS block", "id")
    with grid.resident_blocks(df.filter("id < 50"), 5) as cached_blocks:
        counts = grid.map_with_resident_blocks(
            df, cached_blocks, 5, lambda block: [([len(block.id)],)], "n int"
        )
        assert collect_sorted_rows(counts) == [(30,)] * 5
        plan = (
            counts._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan")[0]
        )
    assert "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan
