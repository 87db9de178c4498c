"""Count tokens per document without materializing each document's token ids.

A tokenizer never merges across pre-tokens, so a document's token count is the sum of frequency times
piece count over its distinct pre-tokens. The piece count is computed once for each distinct pre-token
in the corpus and then joined to the frequencies.

Word frequencies are heavily skewed, so the most common pre-tokens are joined map-side against a
size-limited broadcast table, and only the rare ones are shuffled.
"""

from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matinee.llm.batches import (
    find_string_indices,
    value_lengths,
    map_batches,
    batch_struct_udf,
    expand_struct,
)
from matinee.llm.bpe import BytePairTokenizer
from matinee.llm.pre_tokens import split_texts
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize_to_parquet

MAX_COMMON_PRE_TOKENS = 400_000
MAX_COMMON_BYTES = 32
SPACE_MARK = "▁"


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 4096) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for the untruncated texts in ``(doc_id, text)``.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` JSON file. Counts match the
    corresponding library, excluding BOS and EOS tokens. A null or empty text has 0 bytes and 0 tokens.
    Rows with the same id, including a null id, are summed as one document. Other columns are ignored.
    """
    counter = (
        PieceCounter(tokenizer_file)
        if tokenizer_file.endswith(".model")
        else BytePairCounter(tokenizer_file)
    )
    vocabulary = materialize_to_parquet(
        build_pre_token_vocabulary(docs, counter), "pre-tokens"
    )
    count_batch = partial(
        _count_pre_tokens,
        counter=counter,
        common=_collect_common_pre_tokens(vocabulary),
    )
    schema = "doc_id bigint, pre_token string, frequency int, n_bytes int"
    frequencies = map_batches(docs.select("doc_id", "text"), count_batch, schema)
    with_piece_counts = skew_safe_join(
        frequencies, vocabulary.select("pre_token", "n_pieces"), "pre_token"
    )
    totals = with_piece_counts.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.expr(
            "sum(if(n_bytes IS NULL, bigint(frequency) * n_pieces, frequency)) AS n_tokens"
        ),
    )
    return totals.withColumn("over_limit", F.col("n_tokens") > limit)


def build_pre_token_vocabulary(
    docs: DataFrame, counter: "PieceCounter | BytePairCounter"
) -> DataFrame:
    """Return ``(pre_token, frequency, n_pieces)`` for each distinct pre-token in the texts."""

    def count_batch(texts):
        return pc.value_counts(counter.pre_tokens(texts)[0]).flatten()

    batch_counts = map_batches(
        docs.select("text"), count_batch, "pre_token string, frequency bigint"
    )
    frequencies = batch_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return expand_struct(
        frequencies,
        batch_struct_udf(
            lambda batch: (counter.n_pieces(batch),), "n_pieces int", "pre_token"
        ),
    )


class PieceCounter:
    """Token counter for a SentencePiece BPE model with identity normalization, a leading space and byte fallback.

    No piece may contain a line feed or a space after a non-space character, so both start a new pre-token.
    """

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = model.id_to_piece(list(range(len(model))))
        sample = "Ａ   é\t\n "
        if (
            model.normalize(sample) != f" {sample}".replace(" ", SPACE_MARK)
            or "<0x0A>" not in pieces
            or any(
                "\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK)
                for piece in pieces
            )
        ):
            raise ValueError(
                f"{path} normalizes text, lacks byte fallback or has pieces that span words"
            )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and the number of pre-tokens per text."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        return split_texts(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), _word_and_line_starts
        )

    def n_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces per pre-token. A prepended line feed stops the model's leading space from merging in."""
        encoded = self._model.encode(
            [f"\n{pre_token}" for pre_token in pre_tokens.to_pylist()], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int32, len(encoded)) - len(
            self._model.encode("\n")
        )


class BytePairCounter:
    """Token counter for a byte-level BPE tokenizer, with the same interface as ``PieceCounter``."""

    def __init__(self, path: str):
        self._tokenizer = BytePairTokenizer(path)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and the number of pre-tokens per text."""
        return self._tokenizer.pre_tokenizer.chunks(texts)

    def n_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces per pre-token."""
        return value_lengths(self._tokenizer.merge(pre_tokens))


def _word_and_line_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return is_space & ~np.roll(is_space, 1) | (data == ord("\n"))


def _collect_common_pre_tokens(vocabulary: DataFrame) -> pa.Table:
    """Collect ``(pre_token, n_pieces)`` for frequent short pre-tokens, capped at ``MAX_COMMON_PRE_TOKENS`` via a histogram."""
    candidates = vocabulary.filter(
        f"octet_length(pre_token) <= {MAX_COMMON_BYTES} AND frequency > 1"
    )
    candidates = candidates.withColumn("level", F.expr("int(8 * log2(frequency))"))
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = max(
        (
            level
            for (level, _), total in zip(histogram, running_totals)
            if total > MAX_COMMON_PRE_TOKENS
        ),
        default=0,
    )
    return (
        candidates.filter(f"level > {cutoff}")
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(
    doc_ids: pa.Array, texts: pa.Array, *, counter, common: pa.Table
) -> tuple:
    """Return one row per (document, rare pre-token) pair, plus one subtotal row per document.

    A subtotal row holds the document's byte count and the token count of its common pre-tokens. It
    needs nothing from the join and uses the document id as its join key only to avoid skew.
    """
    pre_tokens, n_pre_tokens = counter.pre_tokens(texts)
    pre_tokens = pre_tokens.dictionary_encode()
    row_indices = np.arange(len(texts)).repeat(n_pre_tokens)
    codes = pre_tokens.indices.to_numpy()
    n_pieces = np.append(common["n_pieces"], -1)[
        find_string_indices(pre_tokens.dictionary, common["pre_token"])
    ][codes]
    is_rare = n_pieces < 0
    packed_pairs, frequencies = np.unique(
        row_indices[is_rare] << 32 | codes[is_rare], return_counts=True
    )
    subtotals = np.bincount(row_indices, n_pieces.clip(0), len(texts)).astype(np.int64)
    join_keys = pre_tokens.dictionary.take(packed_pairs & 0xFFFFFFFF)
    return (
        pa.concat_arrays([doc_ids.take(packed_pairs >> 32), doc_ids]),
        pa.concat_arrays([join_keys, doc_ids.cast(join_keys.type)]),
        np.append(frequencies, subtotals),
        pa.concat_arrays(
            [pa.nulls(len(packed_pairs), pa.int64()), pa.array(value_lengths(texts))]
        ),
    )
