"""Split texts into passages and extract a fixed-size, language-agnostic feature vector for each."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels import arrays
from matinee.llm.batches import concat_utf8_bytes, value_lengths
from matinee.llm.rolling import RollingHash
from matinee.llm.words import hash_words, split_words

MAX_PASSAGE_WORDS = 64
WORD_LENGTH_BINS = 16
WORD_HASH_BUCKETS = 64

# Byte classes that are counted separately; all other bytes fall into one extra class.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_ROLLING_HASH = RollingHash()


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``MAX_PASSAGE_WORDS`` words; a text with no words
    yields one empty passage. The features are normalized histograms of byte classes, word lengths and
    word hashes, three repetition rates, and the log-scaled word counts of the passage, its text and that
    text's average line.
    """
    words, n_words = split_words(texts)
    n_passages = np.maximum(-(-n_words // MAX_PASSAGE_WORDS), 1)
    text_idx = np.arange(len(texts)).repeat(n_words)
    position = arrays.concat_ranges(np.zeros_like(n_words), n_words)
    passage_idx = (
        arrays.start_offsets(n_passages)[text_idx]
        + position * n_passages[text_idx] // n_words[text_idx]
    )
    total_passages = int(n_passages.sum())
    passage_sizes = np.bincount(passage_idx, minlength=total_passages)

    def normalized_histogram(bin_ids, n_bins, values_per_word=1):
        flat_idx = (passage_idx * n_bins).repeat(values_per_word)
        counts = np.bincount(
            np.add(flat_idx, bin_ids, out=flat_idx), minlength=total_passages * n_bins
        ).reshape(total_passages, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    hashes = hash_words(words, _ROLLING_HASH)
    lengths = value_lengths(words)
    lag1_hashes, lag2_hashes = (
        np.where(position >= lag, np.roll(hashes, lag), 0) for lag in (1, 2)
    )
    trigram_hashes = hashes + 3 * lag1_hashes + 5 * lag2_hashes
    repeats = (
        passage_idx[hashes == lag1_hashes],
        _find_repeated_word_passages(passage_idx, passage_idx, hashes),
        _find_repeated_word_passages(passage_idx, text_idx, trigram_hashes),
    )
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    features = [
        normalized_histogram(
            np.frombuffer(concat_utf8_bytes(words).translate(BYTE_TO_CLASS), np.uint8),
            len(BYTE_CLASSES) + 1,
            lengths,
        ),
        normalized_histogram(
            np.minimum(lengths, WORD_LENGTH_BINS) - 1, WORD_LENGTH_BINS
        ),
        normalized_histogram(
            (hashes >> 32).astype(np.int64) * WORD_HASH_BUCKETS >> 32, WORD_HASH_BUCKETS
        ),
        *(
            np.bincount(repeat_passages, minlength=total_passages)
            / np.maximum(passage_sizes, 1)
            for repeat_passages in repeats
        ),
        *(
            np.log1p(count) / 8
            for count in (
                passage_sizes,
                n_words.repeat(n_passages),
                (n_words / n_lines).repeat(n_passages),
            )
        ),
    ]
    return np.column_stack(features).astype(np.float32), n_passages


def _find_repeated_word_passages(
    passage_idx: np.ndarray, scope_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the passage index of every word whose hash already occurred in the same scope (passage or text)."""
    order = arrays.stable_argsort((hashes >> 32).astype(np.int64))
    return passage_idx[
        order[1:][(np.diff(hashes[order]) == 0) & (np.diff(scope_idx[order]) == 0)]
    ]
