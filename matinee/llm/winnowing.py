"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

All transformations are partition-local and need no shuffle.
"""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.batches import batch_struct_udf, expand_struct
from matinee.llm.rolling import RollingHash, sliding_minimum

LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Fingerprint(NamedTuple):
    """The selected hashes of a text in order, and the code point offset of each hash's k-gram."""

    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """Return the SHA-256 hex digest of all hashes and positions."""
        return hashlib.sha256(
            self.hashes.astype("<i8").tobytes() + self.positions.astype("<i4").tobytes()
        ).hexdigest()


@dataclass
class Winnower:
    """Selects the minimum hash in each sliding window of ``window`` consecutive ``k``-grams of code points.

    Two texts that share ``k + window - 1`` consecutive code points are guaranteed to share a selected hash,
    and matches shorter than ``k`` are not detected. A text shorter than ``k`` is treated as a single k-gram,
    and one with fewer than ``window`` k-grams as a single window. A null or empty text has an empty fingerprint.
    """

    k: int = 16
    window: int = 17

    def __post_init__(self):
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be positive")
        self._rolling = RollingHash()

    def gram_hashes(self, text: str) -> np.ndarray:
        """Return the rolling hash of every k-gram."""
        return self._rolling.of_grams(
            np.frombuffer(text.encode("utf-32-le"), "<u4") + 1, min(self.k, len(text))
        )

    def fingerprint(self, text: str | None) -> Fingerprint:
        """Compute the fingerprint, comparing hashes by their upper 32 bits and choosing the rightmost on ties."""
        if not text:
            return Fingerprint(np.zeros(0, np.int64), np.zeros(0, np.int32))
        hashes = self.gram_hashes(text)
        sort_keys = (hashes | LOW_32_BITS_MASK) - np.arange(
            len(hashes), dtype=np.uint64
        )
        window_minima = _drop_consecutive_duplicates(
            sliding_minimum(sort_keys, min(self.window, len(hashes)))
        )
        positions = (~window_minima & LOW_32_BITS_MASK).astype(np.int32)
        return Fingerprint(hashes[positions].view(np.int64), positions)


def with_fingerprints(docs: DataFrame, winnower: Winnower | None = None) -> DataFrame:
    """Add or replace ``hashes`` and ``positions`` with the fingerprint of each row's full ``text``."""
    winnower = winnower or Winnower()

    def fingerprint_batch(texts: pa.Array):
        return zip(*map(winnower.fingerprint, texts.to_pylist()))

    return expand_struct(
        docs,
        batch_struct_udf(
            fingerprint_batch, "hashes array<bigint>, positions array<int>", "text"
        ),
    )


def compare_fingerprints(
    df: DataFrame,
    text_col: str,
    other_cols: list[str],
    winnower: Winnower | None = None,
) -> DataFrame:
    """Compare the fingerprint of ``text_col`` with the fingerprint of each column in ``other_cols``.

    Adds or replaces ``digests``, with one entry per fingerprint starting with ``text_col``, and ``likeness``,
    with one entry per other column: the Jaccard similarity of the two hash sets, or 1 if both are empty.
    """
    winnower = winnower or Winnower()

    def compare_row(*texts):
        fingerprints = [winnower.fingerprint(text) for text in texts]
        base_set, *other_sets = (
            _drop_consecutive_duplicates(np.sort(fp.hashes)) for fp in fingerprints
        )
        return [fp.digest() for fp in fingerprints], [
            _jaccard(base_set, other_set) for other_set in other_sets
        ]

    def compare_batch(*columns: pa.Array):
        return zip(*map(compare_row, *(column.to_pylist() for column in columns)))

    return expand_struct(
        df,
        batch_struct_udf(
            compare_batch,
            "digests array<string>, likeness array<double>",
            text_col,
            *other_cols
        ),
    )


def locate_matches(
    df: DataFrame, text_col: str, other_col: str, winnower: Winnower | None = None
) -> DataFrame:
    """Add or replace ``matches``: each shared hash's position in ``text_col`` and first position in ``other_col``."""
    winnower = winnower or Winnower()

    def locate_row(text, other_text):
        fp = winnower.fingerprint(text)
        other_fp = winnower.fingerprint(other_text)
        first_positions = dict(
            zip(other_fp.hashes[::-1].tolist(), other_fp.positions[::-1].tolist())
        )
        return [
            (pos, first_positions[h])
            for h, pos in zip(fp.hashes.tolist(), fp.positions.tolist())
            if h in first_positions
        ]

    def locate_batch(texts: pa.Array, other_texts: pa.Array):
        return (list(map(locate_row, texts.to_pylist(), other_texts.to_pylist())),)

    schema = "matches array<struct<position int, other_position int>>"
    return expand_struct(
        df, batch_struct_udf(locate_batch, schema, text_col, other_col)
    )


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return values[is_run_start]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    union_size = len(
        _drop_consecutive_duplicates(np.sort(np.concatenate([left, right])))
    )
    return (len(left) + len(right) - union_size) / union_size if union_size else 1.0
