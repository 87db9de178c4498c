"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import passages, queries, substrings
from matinee.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows, window_size):
    """Yield ``(doc_id, n_words, n_removed, remaining_words)`` for each row."""
    rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            min_doc_id_by_window.setdefault(tuple(words[i : i + window_size]), doc_id)
    for doc_id, words in rows:
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        removed = {
            i + k
            for i in starts
            if min_doc_id_by_window[tuple(words[i : i + window_size])] < doc_id
            for k in range(window_size)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference(deduplicated_df, rows, window_size):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        reference_substring_dedup(rows, window_size), key=str
    )


def make_corpus_with_duplicates():
    """Build rows with exact duplicates, near-duplicates, a widely shared passage and chance overlaps."""
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    texts = [generate_text(2, 70)] * 30 + [
        f"{generate_text(n, 15)} {generate_text(3, 14)} {generate_text(-n, 15)}"
        for n in range(10, 50)
    ]
    texts += [
        " ".join(f"x{n}" if rng.random() < 0.03 else word for word in base_words)
        for n in range(40)
    ]
    texts += [generate_text(n, rng.randrange(90), vocabulary=2) for n in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics(references, probe, doc_id):
    expected = [
        max(
            (
                n
                for n in range(stop + 1)
                for text in references[:doc_id]
                if probe[stop - n : stop] in text
            ),
            default=0,
        )
        for stop in range(1, len(probe) + 1)
    ]
    assert (
        list(
            SuffixAutomaton.of(enumerate(references)).matching_statistics(probe, doc_id)
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_500, 10**6])
def test_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(substrings, "PROBE_BYTES_PER_COPY", 1_000)
    monkeypatch.setattr(passages, "BLOCK_WORDS", 40)
    rows = make_corpus_with_duplicates()
    assert_matches_reference(
        substrings.remove_repeats(create_documents_df(spark, rows), 12), rows, 12
    )


def test_reference_count_is_bounded_for_widely_shared_passage(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(0, 80)} {generate_text(n + 1_000, 30)}",
        )
        for n in range(1, 400)
    ]
    docs = create_documents_df(spark, rows).withColumn("text_hash", F.xxhash64("text"))
    references_df = passages.find_candidate_passages(docs, 50).filter("reference")
    assert (
        references_df.groupBy("home").count().agg(F.max("count")).first()[0]
        <= 2 * passages.MAX_HOLDERS
    )


def test_edge_case_rows_match_reference(spark):
    shared = generate_text(5, 50)
    long_text = make_edge_case_documents()[-1][1]
    rows = [
        *make_edge_case_documents(),
        (100, f"first {shared}"),
        (100, f"{shared} under the same id"),
        (101, "A\tb\n" + shared.replace(" ", "\n ") + "  c  d "),
        (102, f"e {shared}\n"),
        (102, f"e {shared}\n"),
        (103, shared.rpartition(" ")[0]),
        (104, shared.upper()),
        (105, long_text[1_000:]),
        (None, shared),
    ]
    deduplicated_df = substrings.remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).cache()
    assert_matches_reference(deduplicated_df, rows, 50)
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id IN (101, 102)").select("text", "removed", "home")
    ) == [
        ("A\tb\nc  d ", [(2, 52)], "home"),
        *[("e", [(1, 51)], "home")] * 2,
    ]
    assert deduplicated_df.filter("text IS NULL").count() == 1


def test_sample_documents_match_reference(spark, corpus, corpus_texts):
    deduplicated_rows = reference_substring_dedup(corpus_texts.items(), 50)
    expected = [
        (*fields, hashlib.sha256(b" ".join(remaining_words)).hexdigest())
        for *fields, remaining_words in deduplicated_rows
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, corpus)) == sorted(
        expected
    )
