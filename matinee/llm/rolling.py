"""Vectorized polynomial rolling hashes and sliding-window minimums."""

import numpy as np

# The odd polynomial base, its inverse modulo 2^64, and the multiplier for the final bit-mixing step.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class RollingHash:
    """Position-independent polynomial hash for contiguous ranges of non-zero unsigned integers.

    Each value is weighted by a power of the base, so the hash of a range is a simple sum. Multiplying
    by an inverse power then cancels out the range's offset. The powers are cached between calls.
    """

    def __init__(self):
        self._powers = np.ones((2, 0), np.uint64)

    def __reduce__(self):
        return type(self), ()

    def of_grams(self, values: np.ndarray, k: int) -> np.ndarray:
        """Return the hash of every k-gram, computed as a difference of prefix sums."""
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._weighted(values), out=prefix_sums[1:])
        gram_sums = prefix_sums[k:] - prefix_sums[:-k]
        return _mix_hashes(gram_sums * self._powers[1, : len(gram_sums)])

    def of_runs(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash of each segment of ``values`` delimited by the offsets in ``starts``."""
        return _mix_hashes(
            np.add.reduceat(self._weighted(values), starts) * self._powers[1, starts]
        )

    def _weighted(self, values: np.ndarray) -> np.ndarray:
        if len(values) > self._powers.shape[1]:
            bases = np.array([[BASE], [BASE_INVERSE]], np.uint64)
            self._powers = np.broadcast_to(bases, (2, len(values) * 9 // 8)).cumprod(
                axis=1
            )
        return values * self._powers[0, : len(values)]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, computed by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * MIX_MULTIPLIER
