"""Plan sequence packing from a histogram of piece lengths (based on Krell et al., 2021).

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least
squares finds the pattern counts that best match the histogram. The counts are rounded, and the remaining
pieces are packed with best-fit decreasing. The cost depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_PATTERN_LENGTHS = 4_096
MAX_FIT_ROUNDS = 24
PATTERNS_PER_ROUND = 1_024
DESCENT_STEPS = 60


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` lists its ``(length, piece count)`` pairs in order."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts with exactly ``histogram[length]`` slots per length. The last histogram index is the capacity."""
    patterns, pattern_counts = fit_pattern_counts(
        enumerate_patterns(histogram), histogram
    )
    remaining, layouts = histogram.tolist(), []
    for idx in np.argsort(-pattern_counts, kind="stable").tolist():
        contents = Counter(length for length in patterns[idx].tolist() if length)
        n_sequences = min(
            round(pattern_counts[idx]),
            *(remaining[length] // n_pieces for length, n_pieces in contents.items()),
        )
        if n_sequences:
            layouts.append(SequenceLayout(n_sequences, tuple(contents.items())))
            for length, n_pieces in contents.items():
                remaining[length] -= n_sequences * n_pieces
    return layouts + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of lengths that sum to the capacity, with 0 marking an empty slot.

    Only the ``MAX_PATTERN_LENGTHS`` most frequent lengths are used. The rest fall back to best-fit packing.
    """
    capacity = len(histogram) - 1
    is_eligible = np.zeros(capacity + 1, bool)
    top_lengths = np.argsort(-histogram, kind="stable")[:MAX_PATTERN_LENGTHS]
    is_eligible[top_lengths], is_eligible[0] = histogram[top_lengths] > 0, True
    lengths = np.flatnonzero(is_eligible).astype(np.int32)
    patterns = []
    for longest in lengths:
        remaining = capacity - longest
        middle = lengths[
            (2 * lengths >= remaining) & (lengths <= min(longest, remaining))
        ]
        middle = middle[is_eligible[remaining - middle]]
        patterns.append(
            np.column_stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit pattern counts to the histogram by least squares and return the active patterns and their positive counts.

    Squared residuals are weighted by length, because long pieces are the hardest to pack later. Each
    round adds the patterns with the steepest gradient to an active set, solves for that set, and drops
    patterns whose count reaches 0. The solution is sparse with large counts, so rounding error is small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    patterns = np.random.default_rng(0).permutation(patterns)
    active = np.zeros(0, np.int64)
    counts = np.zeros(0)
    for _ in range(MAX_FIT_ROUNDS):
        weighted_residuals = weights * (
            histogram - _count_slots_by_length(patterns[active], counts, len(histogram))
        )
        neg_gradient = sum(weighted_residuals[lengths] for lengths in patterns.T)
        neg_gradient[active] = 0
        # The globally steepest patterns share the same lengths, so pick the steepest in each random batch instead.
        batches = np.pad(
            neg_gradient,
            (0, PATTERNS_PER_ROUND - len(neg_gradient) % PATTERNS_PER_ROUND),
        ).reshape(PATTERNS_PER_ROUND, -1)
        selected = (
            batches.argmax(axis=1) + np.arange(PATTERNS_PER_ROUND) * batches.shape[1]
        )[batches.max(axis=1) > 1e-6]
        active = np.append(active, selected)
        counts = _descend(
            patterns[active],
            np.append(counts, np.zeros(len(selected))),
            histogram,
            weights,
        )
        active = active[counts > 0]
        counts = counts[counts > 0]
    return patterns[active], counts


def best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Pack pieces with best-fit decreasing, processing sequences with the same layout as one group."""
    capacity = len(histogram) - 1
    groups = [(capacity, sum(histogram), ())]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, n_sequences, contents = groups.pop(
                bisect_left(groups, (length,))
            )
            n_pieces = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // n_pieces)
            insort(
                groups,
                (
                    free_space - n_pieces * length,
                    n_used,
                    (*contents, (length, n_pieces)),
                ),
            )
            if n_used < n_sequences:
                insort(groups, (free_space, n_sequences - n_used, contents))
            remaining -= n_used * n_pieces
    return [
        SequenceLayout(n_sequences, contents)
        for _, n_sequences, contents in groups
        if contents
    ]


def _count_slots_by_length(
    patterns: np.ndarray, counts: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), counts.repeat(patterns.shape[1]), n_lengths)


def _descend(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size shrinks as more patterns share its lengths."""
    weighted_slot_counts = weights * _count_slots_by_length(
        patterns, np.ones(len(patterns)), len(histogram)
    )
    step_sizes = 1 / weighted_slot_counts[patterns].sum(axis=1)
    lookahead = counts
    for iteration in range(DESCENT_STEPS):
        weighted_residuals = weights * (
            histogram - _count_slots_by_length(patterns, lookahead, len(histogram))
        )
        prev_counts = counts
        counts = np.maximum(
            lookahead
            + step_sizes * sum(weighted_residuals[lengths] for lengths in patterns.T),
            0,
        )
        lookahead = counts + iteration / (iteration + 3) * (counts - prev_counts)
    return counts
