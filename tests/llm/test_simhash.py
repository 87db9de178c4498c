"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from matinee.llm import queries, simhash
from matinee.llm.bit_planes import find_hamming_pairs
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def reference_clusters(fingerprints, radius=4):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return partition(fingerprints, pairs)


def reference_rows(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = reference_clusters(set(fingerprints))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in clusters[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_fingerprint_clusters(n_clusters, cluster_size):
    """Generate chains of signed fingerprints, each a few bit flips away from the previous one."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(n_clusters):
        value = rng.getrandbits(64)
        for _ in range(cluster_size):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_hamming_pairs_match_brute_force(radius):
    values = np.array(make_fingerprint_clusters(20, 10) * 2).view(np.uint64)
    lo, hi = np.sort(
        np.random.default_rng(radius).integers(0, len(values) + 1, (2, len(values))),
        axis=0,
    )
    actual = [
        pair
        for left, right in find_hamming_pairs(values, lo, hi, radius)
        for pair in zip(left, right)
    ]
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    assert sorted(actual) == [
        (i, j) for i, j in zip(*np.nonzero(within_radius)) if lo[i] <= j < hi[i]
    ]


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**12])
def test_near_duplicates_share_lsh_key_at_every_corpus_size(n_fingerprints):
    masks = simhash._lsh_key_masks(n_fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_tiling_skewed_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SEGMENT_SIZE", 16)
    values = sorted({value & ~0xFFFF for value in make_fingerprint_clusters(30, 8)})
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint"), 4
    )
    assert partition(values, edges.collect()) == reference_clusters(values)


def test_edge_case_rows_match_reference(spark):
    text = generate_text(1, 900)
    rows = [
        *make_edge_case_documents(),
        (50, text),
        (50, text),
        (49, text.upper() + " tail"),
        (None, text),
        (None, "alone"),
    ]
    actual = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    actual = [(doc_id, value % 2**64, component) for doc_id, value, component in actual]
    assert sorted(actual, key=str) == sorted(reference_rows(rows), key=str)
    assert {component for doc_id, _, component in actual if doc_id in (50, None)} == {
        49,
        None,
    }


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 900)
    rows = [
        (7, text),
        (3, text + " x"),
        (3, text + " x"),
        (None, text),
        (None, "alone"),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "alone"),
        (3, text + " x"),
        (8, " "),
    ]


def test_sample_documents_match_reference(spark, corpus, corpus_texts):
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_rows(list(corpus_texts.items()))
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus)) == sorted(
        expected
    )
