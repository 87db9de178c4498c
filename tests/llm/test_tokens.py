"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matinee.llm import bpe, queries, token_counts
from matinee.llm.merge_trees import REMOVED, MergeTable
from matinee.llm.tables import tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "'s",
    "'LL",
    "the",
    "İ",
    "Σ",
    "e\u0301",
    "7",
    "▁",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@cache
def load(name):
    return bpe.BytePairTokenizer(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


@cache
def load_pieces():
    path = tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    return token_counts.PieceCounter(path), SentencePieceProcessor(model_file=path)


def reference_token_ids(name, text):
    if name.endswith(".model"):
        return load_pieces()[1].encode(text or "")
    return load(name)[1].encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("copies", [1, 50])
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(copies):
    a, b, aa, ab, aaab = range(5)
    table = MergeTable(np.array([(a, b, ab), (a, a, aa), (aa, ab, aaab)]))
    words = [[a, a, a], [a, a, b], [a], [b], [a, a, a, b]] * copies
    merged = table.apply(np.concatenate(words), np.array(list(map(len, words))))
    assert (
        merged[merged != REMOVED].tolist()
        == ([aa, a] + [a, ab] + [a] + [b] + [aaab]) * copies
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_very_long_word(name):
    word = "".join(np.random.default_rng(0).choice(list("etaoinsh"), 200_000))
    assert load(name)[0].encode(pa.array([word])).to_pylist() == [
        reference_token_ids(name, word)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference(name, texts):
    tokenizer, reference_tokenizer = load(name)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts]
    assert tokenizer.decode(ids) == reference_tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_latin_character_classes_match_reference(name):
    texts = [
        f"a{char}{char}12{char}.. {char} {char}" for char in map(chr, range(0x300))
    ]
    assert load(name)[0].encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY)
def test_pre_token_piece_counts_sum_to_reference_count(text):
    counter, reference_tokenizer = load_pieces()
    assert counter.n_pieces(counter.pre_tokens(pa.array([text]))[0]).sum() == len(
        reference_tokenizer.encode(text)
    )


def test_byte_level_round_trip_of_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_IDS", 10)
    tokenizer = bpe.BytePairTokenizer(tokenizer_path(TOKENIZER_FILES[1]))
    rows = [*make_edge_case_documents(), (None, "twice"), (None, "twice")]
    actual = bpe.decode(
        bpe.encode(
            with_conflicting_columns(create_documents_df(spark, rows)), tokenizer
        ),
        tokenizer,
    ).collect()
    assert [(row.doc_id, row.decoded, row.ids, row.score) for row in actual] == [
        (doc_id, text or "", reference_token_ids(TOKENIZER_FILES[1], text), "score")
        for doc_id, text in rows
    ]


def test_decode_skips_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(ids_df, load(TOKENIZER_FILES[0])[0]).collect()
    ] == ["", "", '! "']


def test_rejects_unsupported_tokenizer_file(tmp_path):
    spec = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.BytePairTokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize("name", [queries.SENTENCEPIECE_MODEL_FILE, *TOKENIZER_FILES])
def test_edge_case_token_counts_match_reference(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "MAX_COMMON_PRE_TOKENS", 500)
    rows = [
        *make_edge_case_documents(),
        (77, "77 77 3"),
        (77, "77 77 3"),
        (None, "no id"),
        (None, None),
    ]
    expected = {}
    for doc_id, text in rows:
        counts = np.array(
            [len((text or "").encode()), len(reference_token_ids(name, text))]
        )
        expected[doc_id] = expected.get(doc_id, 0) + counts
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_path(name),
        limit=300,
    )
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(
        (
            (doc_id, *totals.tolist(), bool(totals[1] > 300))
            for doc_id, totals in expected.items()
        ),
        key=str,
    )


def test_sample_documents_round_trip(spark, corpus, corpus_texts):
    reference_tokenizer = load(queries.BPE_TOKENIZER_FILE)[1]
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        ids = reference_token_ids(queries.BPE_TOKENIZER_FILE, text)
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus)) == expected


def test_sample_token_counts_match_reference(spark, corpus, corpus_texts):
    counts = {
        doc_id: len(reference_token_ids(queries.SENTENCEPIECE_MODEL_FILE, text))
        for doc_id, text in corpus_texts.items()
    }
    expected = [
        (doc_id, len((corpus_texts[doc_id] or "").encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, corpus)) == sorted(expected)
