"""Tests that operators treat invalid UTF-8 as if it were decoded with replacement characters."""

import pytest

from matinee.llm import (
    bpe,
    chat,
    packing,
    quality,
    queries,
    simhash,
    substrings,
    warc,
    winnowing,
)
from matinee.llm.tables import tokenizer_path
from matinee.llm.token_counts import count_tokens
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted_rows

SHARED_PASSAGE = generate_text(1, 70).encode()
# Deliberately invalid UTF-8: a Latin-1 byte, a UTF-16 BOM, a truncated multibyte sequence and a lone surrogate.
MALFORMED_TEXTS = [
    SHARED_PASSAGE + b" caf\xe9 x",
    b"\xff\xfe " + SHARED_PASSAGE + b" \xe2\x82",
    b"\xed\xa0\x80",
    "é".encode(),
    b"",
    None,
]


def load_word_tokenizer():
    return bpe.BytePairTokenizer(tokenizer_path(queries.BPE_TOKENIZER_FILE))


def scores_by_own_model(docs):
    model = quality.fit_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), steps=10
    )
    return quality.score_quality(docs, model).select("doc_id", "score")


OPERATORS = {
    "simhash": lambda docs: docs.select("doc_id", simhash.fingerprint("text")),
    "substrings": substrings.remove_repeats,
    "bpe": lambda docs: bpe.round_trip(docs, load_word_tokenizer()).drop("text"),
    "winnowing": lambda docs: winnowing.with_fingerprints(docs).drop("text"),
    "token_counts": lambda docs: count_tokens(
        docs, tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    ),
    "chat": lambda docs: chat.format_chats(
        docs.selectExpr("1 AS conv_id", "doc_id AS turn", "text AS role", "text")
    ),
    "quality": scores_by_own_model,
    "packing": lambda docs: packing.tokenize_into_pieces(
        docs, load_word_tokenizer(), queries.EOS_TOKEN_ID
    ),
}


@pytest.fixture
def malformed(spark):
    df = spark.createDataFrame(enumerate(MALFORMED_TEXTS), "doc_id bigint, data binary")
    return df.selectExpr("doc_id", "string(data) AS text")


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_decoded_as_replacement_characters(spark, malformed, name):
    decoded = [
        None if data is None else data.decode(errors="replace")
        for data in MALFORMED_TEXTS
    ]
    assert collect_sorted_rows(OPERATORS[name](malformed)) == collect_sorted_rows(
        OPERATORS[name](create_documents_df(spark, list(enumerate(decoded))))
    )


def test_warc_round_trip_preserves_payload_bytes(spark, malformed, tmp_path):
    warc.write_archives(
        malformed.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        f"{tmp_path}/out",
    )
    responses = warc.read_records(spark, f"{tmp_path}/out").filter(
        "record_type = 'response' AND intact"
    )
    assert {bytes(row.payload) for row in responses.collect()} == {
        data or b"" for data in MALFORMED_TEXTS
    }
