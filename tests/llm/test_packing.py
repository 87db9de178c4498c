"""Tests that sequence packing places each token exactly once, without gaps, in a near-minimal number of sequences."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import packing, patterns, queries
from matinee.llm.bpe import BytePairTokenizer
from matinee.llm.tables import tokenizer_path
from matinee.session import scoped_settings
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BPE_TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence's chunks are contiguous and fit ``capacity``, and return the sequence lengths."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return lengths


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_matches_length_histogram_exactly(counts):
    planned_counts = Counter()
    for repeats, contents in patterns.plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * copies for length, copies in contents
        ) <= len(counts)
        for length, copies in contents:
            planned_counts[length] += repeats * copies
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [600, 600, 600, 1_200]
    histogram[[50, 46]] = [600, 0]
    assert sum(layout.repeats for layout in patterns.plan_sequences(histogram)) == 1_200
    assert (
        sum(
            layout.repeats
            for layout in patterns.best_fit_decreasing(histogram.tolist())
        )
        > 1_250
    )


def test_pattern_counts_are_least_squares_optimal():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 40))
    all_patterns = patterns.enumerate_patterns(histogram)
    selected_patterns, repeats = patterns.fit_pattern_counts(all_patterns, histogram)
    weighted_residual = (
        np.arange(41)
        / 41
        * (histogram - np.bincount(selected_patterns.ravel(), repeats.repeat(3), 41))
    )
    assert (
        weighted_residual[all_patterns].sum(axis=1).max() < 0.01
        and abs(weighted_residual[selected_patterns].sum(axis=1)).max() < 0.01
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), *[(None, "same")] * 200]
    tokenizer = BytePairTokenizer(tokenizer_path(queries.BPE_TOKENIZER_FILE))
    chunks = packing.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer,
        end_id=1,
        capacity=301,
    )
    packed = packing.pack(with_conflicting_columns(chunks), capacity=301)
    actual = packed.collect()
    assert sorted((tuple(row[:5]) for row in actual), key=str) == sorted(
        reference_chunks(rows, 301), key=str
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == check_sequence_lengths(actual, 301)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length"):
        packing.pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=10,
        )


def test_sample_documents(spark, corpus, corpus_texts):
    packed = queries.packed_pieces(spark, corpus)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(corpus_texts.items(), 4096)
    ]
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sorted(expected)
    lengths = check_sequence_lengths(packed.collect(), 4096)
    assert len(lengths) <= lengths.total() // 4096 + 2


def test_skewed_lengths_are_balanced_across_partitions(spark):
    chunks = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 100 = 0, 512, 1) AS length"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_pdf = (
            packing.pack(chunks, 512)
            .selectExpr("length", "spark_partition_id() AS task")
            .toPandas()
        )
    assert packed_pdf.groupby("task").length.sum().max() < packed_pdf.length.sum() / 2
