"""Test the tile kernels against dense brute-force results, varying how many join keys are treated as hubs (hot keys)."""

from contextlib import contextmanager
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.kernels import arrays, graph, predictions, product, shelf, similarity
from matinee.kernels.arrays import Columns
from matinee.operators.neighbors import NeighborRule

MIN_SIMILARITY = 0.0001


def random_cases(test):
    with_strategies = given(
        seed=st.integers(0, 10**6), n_hubs=st.sampled_from([0, 1, 2, 4, 99])
    )
    return settings(max_examples=100, deadline=None, derandomize=True, database=None)(
        with_strategies(test)
    )


@contextmanager
def tiny_batches(n_hubs: int):
    """Treat the most frequent join keys as hubs and shrink batch sizes so that every loop runs many iterations."""

    def select_most_frequent_keys(tile):
        return np.argsort(-tile.via_sizes)[:n_hubs]

    with (
        patch.object(product.SparseProduct, "_choose_hubs", select_most_frequent_keys),
        patch.object(product, "PRODUCTS_PER_BATCH", 60),
        patch.object(shelf, "SCORES_PER_BATCH", 40),
        patch.object(shelf, "MIN_BATCH_ROWS", 1),
        patch.object(shelf, "FIRST_WIDTH", 3),
    ):
        yield


class SampleRatingMatrix:
    """A small rating matrix with few distinct values and a group of identical users, to produce many ties."""

    def __init__(self, seed: int, binary: bool | None = None):
        self.rng = rng = np.random.default_rng(seed)
        shape = rng.integers(1, 40), rng.integers(1, 12)
        self.ratings = rng.choice([1.0, 2.5, 5.0], shape) * (
            rng.random(shape) < rng.random(shape[1]) ** 2
        )
        self.ratings[rng.random(shape[0]) < 0.3] = self.ratings[0]
        self.rated = self.ratings > 0
        counts = self.rated.sum(axis=1, keepdims=True)
        totals = self.ratings.sum(axis=1, keepdims=True)
        binary = rng.random() < 0.3 if binary is None else binary
        weights = self.rated * (1.0 if binary else counts * self.ratings - totals)
        norm2 = (weights**2).sum(axis=1)
        self.unit = weights / np.sqrt(np.maximum(norm2, 1e-300))[:, None]
        self.cosine = (
            weights @ weights.T / np.sqrt(np.maximum(np.outer(norm2, norm2), 1e-300))
        )
        np.fill_diagonal(self.cosine, 0)
        self.common = self.rated.astype(int) @ self.rated.T
        users, movies = np.nonzero(self.rated)
        entries = Columns(
            id=users,
            via=movies,
            rating=self.ratings[self.rated],
            weight=weights[self.rated],
            norm2=norm2[users],
        )
        self.entries = entries[rng.permutation(len(users))]

    def some_requests(self) -> Columns:
        users, movies = np.nonzero(self.rng.random(self.rated.shape) < 0.6)
        return Columns(id=users, via=movies)[self.rng.permutation(len(users))]


def batches_to_rows(batches) -> list[tuple]:
    return sorted(
        row for batch in batches for row in zip(*(column.tolist() for column in batch))
    )


def reference_top_k(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> list[tuple[int, int]]:
    order = sorted(
        np.flatnonzero(eligible),
        key=lambda col: (-np.floor(scores[col] * 1e6 + 0.5), col),
    )
    return list(enumerate(order[:k], 1))


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


@random_cases
def test_nearest_neighbors_match_brute_force(seed, n_hubs):
    data = SampleRatingMatrix(seed)
    k = int(data.rng.integers(1, 8))
    with tiny_batches(n_hubs):
        actual = batches_to_rows(
            similarity.nearest(data.entries, data.entries, k=k, floor=MIN_SIMILARITY)
        )
    expected = [
        (user, rank, neighbor, data.common[user, neighbor], cosine[neighbor])
        for user, cosine in enumerate(data.cosine)
        for rank, neighbor in reference_top_k(cosine, cosine > MIN_SIMILARITY, k)
    ]
    assert_rows_close(actual, expected)


@random_cases
def test_candidates_are_selected_on_pruned_vectors_and_rescored_exactly(seed, n_hubs):
    data = SampleRatingMatrix(seed)
    strong_mask = data.rng.random(data.rated.shape) < 0.6
    right = Columns(
        **vars(data.entries), strong=strong_mask[data.entries.id, data.entries.via]
    )
    approx_cosine = (
        data.unit @ (data.unit * strong_mask).T * (1 - np.eye(len(strong_mask)))
    )
    with tiny_batches(n_hubs):
        actual = batches_to_rows(
            similarity.likely_nearest(data.entries, right, n_candidates=3)
        )
    expected = [
        (
            user,
            rank,
            neighbor,
            data.common[user, neighbor],
            approx_cosine[user, neighbor],
            data.cosine[user, neighbor],
        )
        for user in range(len(approx_cosine))
        for rank, neighbor in reference_top_k(
            approx_cosine[user], approx_cosine[user] > 1e-12, 3
        )
    ]
    assert_rows_close(actual, expected)


@random_cases
def test_band_sums_match_brute_force(seed, n_hubs):
    data = SampleRatingMatrix(seed)
    bands = [(1, MIN_SIMILARITY), (-1, MIN_SIMILARITY), (1, 0.3001)]
    requests = data.some_requests()
    with tiny_batches(n_hubs):
        actual = batches_to_rows(
            predictions.compute_band_sums(
                data.entries, data.entries, requests, bands=bands
            )
        )
    expected = []
    for user, movie in sorted(zip(requests.id, requests.via)):
        sums = []
        for sign, threshold in bands:
            raters = data.rated[:, movie] & (sign * data.cosine[user] > threshold)
            weights = data.cosine[user, raters]
            sums += [len(weights), weights.sum(), weights @ data.ratings[raters, movie]]
        if any(sums):
            expected.append((user, movie, *sums))
    assert_rows_close(actual, expected)


@random_cases
def test_top_raters_match_brute_force(seed, n_hubs):
    data = SampleRatingMatrix(seed)
    requests = data.some_requests()
    with tiny_batches(n_hubs):
        actual = batches_to_rows(
            predictions.find_top_raters(
                data.entries, data.entries, requests, k=3, floor=MIN_SIMILARITY
            )
        )
    expected = []
    for user, movie in zip(requests.id, requests.via):
        abs_similarity = abs(data.cosine[user])
        raters = data.rated[:, movie] & (abs_similarity > MIN_SIMILARITY)
        for rank, rater in reference_top_k(abs_similarity, raters, 3):
            total = abs_similarity[raters].sum() * (rank == 1)
            expected.append(
                (
                    user,
                    movie,
                    rater,
                    data.cosine[user, rater],
                    data.ratings[rater, movie],
                    total,
                )
            )
    assert_rows_close(actual, sorted(expected))


@pytest.mark.parametrize(
    "cosine, floor", [(False, -np.inf), (True, -np.inf), (True, 0.3)]
)
@random_cases
def test_top_k_search_matches_brute_force(cosine, floor, seed, n_hubs):
    rng = np.random.default_rng(seed)
    query_vectors = rng.choice([-1.0, 1, 3], (9, 3))
    item_vectors = rng.choice([-2.0, 0.5, 1], (rng.integers(1, 90), 3))
    list_sizes = rng.choice([1, 4, 500], 9)
    excluded_mask = rng.random((9, len(item_vectors))) < rng.random((9, 1))
    scores = query_vectors @ item_vectors.T
    if cosine:
        scores /= np.outer(
            np.linalg.norm(query_vectors, axis=1), np.linalg.norm(item_vectors, axis=1)
        )
    queries = Columns(id=np.arange(9), vector=query_vectors, list_size=list_sizes)
    items = Columns(id=np.arange(len(item_vectors)), vector=item_vectors)[
        rng.permutation(len(item_vectors))
    ]
    excluded = Columns(**dict(zip(("id", "other_id"), np.nonzero(excluded_mask))))
    with tiny_batches(n_hubs):
        actual = batches_to_rows(
            shelf.best_matches(queries, items, excluded, cosine=cosine, floor=floor)
        )
    expected = [
        (query, rank, item, scores[query, item])
        for query in range(9)
        for rank, item in reference_top_k(
            scores[query],
            ~excluded_mask[query] & (scores[query] > floor),
            list_sizes[query],
        )
    ]
    assert_rows_close(actual, expected)


@random_cases
def test_links_preserve_connected_components_of_similarity_graph(seed, n_hubs):
    data = SampleRatingMatrix(seed, binary=True)
    set_sizes = data.rated.sum(axis=1)
    users = np.arange(len(data.rated))
    with tiny_batches(n_hubs):
        edges = batches_to_rows(
            [
                (users, users),
                *similarity.links(data.entries, data.entries, threshold=Fraction(1, 2)),
            ]
        )
    reachable = (4 * data.common**2 >= np.outer(set_sizes, set_sizes)) & (
        data.common > 0
    ) | np.eye(len(users), dtype=bool)
    reachable = np.linalg.matrix_power(reachable, len(users))
    source, target = np.transpose(edges)
    assert batches_to_rows(
        graph.components(Columns(source=source, target=target))
    ) == list(enumerate(reachable.argmax(axis=1)))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("seed", range(20))
def test_prefix_filtering_finds_all_similar_sets(threshold, seed):
    data = SampleRatingMatrix(seed, binary=True)
    entries = data.entries
    entries.probe = (
        data.rated.cumsum(axis=1)[entries.id, entries.via] + 1e-9
        >= threshold**2 * entries.norm2
    )
    expected = [
        (a, b, data.common[a, b], data.cosine[a, b])
        for a, b in np.argwhere(np.triu(data.cosine >= threshold))
    ]
    assert_rows_close(
        batches_to_rows(similarity.similar_sets(entries, entries, threshold=threshold)),
        expected,
    )


def test_movie_rated_by_all_users_is_not_expanded_into_pairs():
    users = np.arange(30_000)
    weights = np.random.default_rng(0).normal(size=(2, len(users)))
    entries = Columns(
        id=np.tile(users, 2),
        via=np.concatenate([np.full(len(users), -1), users // 3]),
        weight=weights.ravel(),
        norm2=np.tile((weights**2).sum(axis=0), 2),
    )
    tile = product.CosineProduct(entries, entries)
    assert tile.via_ids[tile.hubs].tolist() == [-1]
    assert len(tile.pairs(0, tile.n_rows).row) == 3 * len(users)
    assert len(
        batches_to_rows(similarity.nearest(entries, entries, k=2, floor=0.0))
    ) == 2 * len(users)


def test_movie_frequently_requested_by_non_raters_is_a_hub():
    ids, ones = np.arange(2_000), np.ones(2_000)
    entries = Columns(
        id=ids,
        via=np.where(ids < 1_000, ids // 2, -1),
        weight=ones,
        norm2=ones,
        rating=ones,
    )
    tile = predictions._RequestTile(
        entries, entries, Columns(id=ids[:1_000], via=np.full(1_000, -1))
    )
    assert tile.via_ids[tile.hubs].tolist() == [-1]
    assert sum(len(raters.col) for raters in tile.listed_raters()) == 0


@pytest.mark.parametrize("kind", ["differs", "above", "all"])
@pytest.mark.parametrize("threshold", [-0.5, -0.00005, 0.0, 0.00005, 0.5])
def test_neighbor_rule_bands_match_its_predicate(kind, threshold):
    rule = NeighborRule(kind, threshold)
    for value in (
        sign * magnitude
        for sign in (1, -1)
        for magnitude in (1e-5, 8e-5, 1.2e-4, 0.2, 0.49995, 0.5, 0.5002, 1)
    ):
        assert sum(
            coefficient
            for coefficient, (sign, lower_bound) in rule.bands()
            if sign * value > lower_bound
        ) == rule.admits(value)


def test_stable_argsort_handles_keys_too_large_to_pack():
    assert arrays.stable_argsort(np.array([2**62, 5, 2**62, 0])).tolist() == [
        3,
        1,
        0,
        2,
    ]
