"""Split batches of texts into words, and hash words and shingles. Words are delimited by ASCII whitespace."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matinee.kernels import arrays
from matinee.llm.batches import concat_utf8_bytes, value_lengths
from matinee.llm.rolling import RollingHash

HASH_SEED = 42
WHITESPACE = b" \t\n\x0b\x0c\r"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, and the number of words per text. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), value_lengths(words)


def word_start_offsets(text: bytes) -> list[int]:
    """Return the byte offset at which each word starts."""
    is_word_byte = ~np.isin(np.frombuffer(text, np.uint8), list(WHITESPACE))
    return np.flatnonzero(np.diff(is_word_byte, prepend=False))[::2].tolist()


def hash_shingles(
    words: pa.Array, start_indices: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    """Return the unsigned XXH64 of the ``size``-word shingle at each start index, joining words with single spaces."""
    joined = concat_utf8_bytes(words, " ")
    offsets = np.append(0, np.cumsum(value_lengths(words) + 1))
    shingles = (
        joined[lo:hi]
        for lo, hi in zip(
            offsets[start_indices].tolist(),
            (offsets[start_indices + size] - 1).tolist(),
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(start_indices),
    )


def hash_words(words: pa.Array, rolling_hash: RollingHash) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data = np.frombuffer(concat_utf8_bytes(words), np.uint8)
    return rolling_hash.of_runs(
        data + np.uint16(1), arrays.start_offsets(value_lengths(words))
    )
