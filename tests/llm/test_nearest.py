"""Tests for nearest-neighbor search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.kernels.arrays import Columns
from matinee.llm import nearest, queries, vantage_tree
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_folder

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbors(vectors: dict, query_ids, k):
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        distances = np.sqrt(
            np.square(
                np.array([vectors[vec_id] for vec_id in candidate_ids])
                - vectors[query_id]
            ).sum(axis=1)
        )
        for rank, (distance, neighbor_id) in enumerate(
            sorted(zip(distances.tolist(), candidate_ids))[:k], 1
        ):
            yield query_id, rank, neighbor_id, distance


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(nearest, "VALUES_PER_SHARD", 1_200)
    monkeypatch.setattr(nearest, "VALUES_PER_QUERY_BLOCK", 60)
    monkeypatch.setattr(nearest, "QUERIES_PER_SEARCH", 7)
    monkeypatch.setattr(vantage_tree, "LEAF_SIZE", 4)


def test_factor_one_is_exact_with_ties_and_duplicates(spark, small_tiles):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(1, 9, (900, 3)).astype(float).tolist()
        )
    )
    vectors |= dict.fromkeys(range(900, 1_300), [2.0, 2.0, 2.0])
    df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    index = nearest.VectorIndex.build(df)
    assert index.n_shards == {3: 4}
    assert collect_sorted_rows(index.search(df.filter("vec_id % 20 = 0"))) == list(
        reference_neighbors(vectors, range(0, 1_300, 20), 10)
    )


def test_larger_approximation_factor_scans_less_with_bounded_error(monkeypatch):
    points = np.random.default_rng(1).normal(size=(8_000, 6))
    order, radius = vantage_tree.build(points)
    tree = Columns(id=order, vector=points[order], radius=radius)
    original_scan = vantage_tree.KnnSearch._scan
    scan_counts = []

    def counting_scan(search, lo, hi, active_queries):
        scan_counts[-1] += (hi - lo) * len(active_queries)
        original_scan(search, lo, hi, active_queries)

    monkeypatch.setattr(vantage_tree.KnnSearch, "_scan", counting_scan)
    distances = []
    for factor in (0, 1, 3):
        scan_counts.append(0)
        query_batch = Columns(
            id=np.arange(50), vector=points[:50], factor=np.full(50, factor)
        )
        distances.append(vantage_tree.KnnSearch(tree, query_batch, 5).run()[2])
    assert scan_counts[0] > 2 * scan_counts[1] > 4 * scan_counts[2]
    assert (distances[0] == distances[1]).all() and (
        distances[2] <= 3 * distances[0]
    ).all()


def test_edge_case_rows(spark):
    valid_vectors = {
        -(2**63): [1.0, 0.0],
        2**63 - 1: [0.0, 1.0],
        5: [1.0, 1.0],
        6: [1.0, 2.0, 3.0],
        7: [1.0, 2.0, 4.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert collect_sorted_rows(nearest.VectorIndex.build(df).search(df)) == list(
        reference_neighbors(valid_vectors, sorted(valid_vectors), 10)
    )


def test_recall_on_sample_vectors(spark):
    data_dir = get_sample_folder("sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    ground_truth = {
        (query_id, neighbor_id): (rank, score)
        for query_id, rank, neighbor_id, score in reference_neighbors(
            vectors, query_ids, len(vectors)
        )
    }
    actual = collect_sorted_rows(queries.nearest_vectors(spark, data_dir))
    assert len(actual) == 10 * len(query_ids) and actual == sorted(
        actual, key=lambda row: (row[0], row[3], row[2])
    )
    assert all(
        ground_truth[query_id, neighbor_id][1] == score
        for query_id, _, neighbor_id, score in actual
    )
    assert (
        np.mean(
            [
                ground_truth[query_id, neighbor_id][0] <= 10
                for query_id, _, neighbor_id, _ in actual
            ]
        )
        >= 0.95
    )
