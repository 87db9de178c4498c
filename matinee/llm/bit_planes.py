"""Hamming-radius search on bit-sliced fingerprints.

Fingerprints are grouped into blocks of 64, stored as one machine word per bit position, so a single
operation on a bit plane advances 64 comparisons. Distances are accumulated in bit-sliced (vertical)
counters: plane ``i`` of a counter holds bit ``i`` of every lane's count.
"""

from collections.abc import Iterator

import numpy as np

from matinee.kernels import arrays

BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
PLANES_PER_CHECK = 8
BLOCKS_PER_STEP = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into ``planes[bit, block]``, where lane ``i`` is that bit of the block's ``i``-th fingerprint."""
    blocks = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).reshape(-1, LANES)
    lanes = np.arange(LANES, dtype=np.uint64)
    return np.stack(
        [
            np.bitwise_or.reduce((blocks >> bit & 1) << lanes, axis=1)
            for bit in range(BITS)
        ]
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, lo: np.ndarray, hi: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield index arrays ``(i, j)`` for all pairs with ``lo[i] <= j < hi[i]`` and Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(lo < hi, (hi - 1) // LANES - lo // LANES + 1, 0)
    for start, stop in arrays.batch_ranges(n_blocks, BLOCKS_PER_STEP):
        probe_idx = np.arange(start, stop).repeat(n_blocks[start:stop])
        block_idx = arrays.concat_ranges(lo[start:stop] // LANES, n_blocks[start:stop])
        lane_masks = _lane_mask_from(
            lo[probe_idx] - block_idx * LANES
        ) & ~_lane_mask_from(hi[probe_idx] - block_idx * LANES)
        matched_idx, lane_masks = _lanes_within_radius(
            planes, fingerprints[probe_idx], block_idx, lane_masks, radius
        )
        mask_idx, lane = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        yield probe_idx[matched_idx][mask_idx], block_idx[matched_idx][
            mask_idx
        ] * LANES + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        ALL_LANES_MASK << first_lane.clip(0, LANES - 1).astype(np.uint64),
        0,
    )


def _lanes_within_radius(
    planes, probes, blocks, active_masks, radius
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons that have a match within ``radius``.

    Counters are initialized to overflow exactly when a distance exceeds the radius. A comparison is
    pruned once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counter = [
        np.full(
            len(probes), ALL_LANES_MASK if initial_count >> level & 1 else 0, np.uint64
        )
        for level in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        even_diff, odd_diff = (
            planes[i][blocks] ^ (probes >> i & 1) * ALL_LANES_MASK
            for i in (bit, bit + 1)
        )
        counter[0], carry = _carry_save_add(counter[0], even_diff, odd_diff)
        for level in range(1, counter_bits):
            counter[level], carry = counter[level] ^ carry, counter[level] & carry
        active_masks = active_masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(active_masks)
            indices, probes, blocks, active_masks, *counter = (
                arr[active_idx]
                for arr in (indices, probes, blocks, active_masks, *counter)
            )
    return indices, active_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bit planes lane by lane and return the sum and carry planes."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c
