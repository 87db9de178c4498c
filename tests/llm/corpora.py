"""Small edge-case corpora. All texts are synthetic test data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words\n",
    "  it's 2024,\tand we'll   see -- won't we?  \n\n",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301 ﬁn Ａ x² ½",
    "no\u00a0break \u00a0 \u2003wide\u2028line\x85next\x1cfile \x00 nul",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 ▁marked▁▁ \ufffd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>",
    "a" * 700,
    "again " * 300,
]
CONFLICTING_COLUMN_NAMES = (
    "_key _route _fields _cuts _group _rank fingerprint component first home offset start stop ids score "
    "n_words row text_hash count label size position"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate deterministic pseudo-random text from ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple[int, str | None]]:
    """Return ``EDGE_CASE_TEXTS``, a duplicate and a very long text, with IDs including the int64 limits."""
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[6], generate_text(0, 40_000)]
    return list(zip([-(2**63), 2**63 - 1, *range(len(texts))], texts))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame."""
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, each set to its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[bytes]:
    """Encode the text as UTF-8 and split it on ASCII whitespace."""
    return (text or "").encode().split()
