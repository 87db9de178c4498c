"""BPE merging with one segment tree per pre-token.

Leaf ``i`` holds the rank of merging symbol ``i`` with its right neighbour, bit-packed with ``i`` itself,
and each internal node holds the minimum of its children. The root is therefore the leftmost merge with
the lowest rank. A merge updates three leaves and their paths to the root. Trees of the same size are
batched and advance one merge each per step, so the work can be vectorized. When there are too few trees
to benefit, such as for a single very long word, each tree is processed individually.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from matinee.kernels import arrays

LEAVES_PER_FOREST = 1 << 16
MIN_TREES_PER_FOREST = 16
REMOVED = -1


class MergeTable:
    """A vocabulary's BPE merge rules, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray):
        self.no_merge = len(merges)
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._products = merges[:, 2]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each consecutive segment until no rule applies. The right symbol of a merged pair becomes ``REMOVED``."""
        symbols = symbols.astype(np.int64)
        starts = arrays.start_offsets(lengths)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            same_height_idx = np.flatnonzero(heights == height)
            trees_per_forest = max(LEAVES_PER_FOREST >> height, 1)
            for segments in np.split(
                same_height_idx,
                range(trees_per_forest, len(same_height_idx), trees_per_forest),
            ):
                symbol_idx = arrays.concat_ranges(starts[segments], lengths[segments])
                slots = arrays.concat_ranges(
                    np.arange(len(segments)) << height, lengths[segments]
                )
                leaves = np.full(len(segments) << height, REMOVED)
                leaves[slots] = symbols[symbol_idx]
                if len(segments) >= MIN_TREES_PER_FOREST:
                    self._merge_forest(leaves, height)
                else:
                    leaves = np.concatenate(
                        [
                            self._merge_tree(tree_leaves.tolist())
                            for tree_leaves in np.split(leaves, len(segments))
                        ]
                    )
                symbols[symbol_idx] = leaves[slots]
        return symbols

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_tree(self, symbols: list[int]) -> list[int]:
        """Apply all merges to a single tree.

        ``symbols`` must have a power-of-two length and end with ``REMOVED``. Node ``n`` has children
        ``2n`` and ``2n + 1``.
        """
        size = len(symbols)
        get_rank = self._rank_of.get
        no_merge = self.no_merge
        prev_slot, next_slot = (
            [(slot + step) % size for slot in range(size)] for step in (-1, 1)
        )
        tree = [no_merge << 32] * (2 * size)

        def update_leaf(slot):
            node = size + slot
            min_key = (
                get_rank(symbols[slot] << 32 | symbols[next_slot[slot]], no_merge) << 32
                | slot
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for slot in range(size):
            update_leaf(slot)
        while tree[1] < no_merge << 32:
            rank, slot = divmod(tree[1], 2**32)
            removed_slot = next_slot[slot]
            symbols[slot], symbols[removed_slot] = int(self._products[rank]), REMOVED
            next_slot[slot] = next_slot[removed_slot]
            prev_slot[next_slot[slot]] = slot
            for changed_slot in (removed_slot, prev_slot[slot], slot):
                update_leaf(changed_slot)
        return symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self.no_merge, ranks)

    def _merge_forest(self, symbols: np.ndarray, height: int) -> None:
        """Vectorized, in-place version of ``_merge_tree`` for many trees of ``2 ** height`` slots, stored level by level."""
        slots = np.arange(len(symbols))
        prev_slot = np.roll(slots, 1)
        next_slot = np.roll(slots, -1)
        levels = [self._ranks(symbols, symbols[next_slot]) << 32 | slots]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] < self.no_merge << 32]):
            slot = roots & 0xFFFFFFFF
            removed_slot = next_slot[slot]
            symbols[slot], symbols[removed_slot] = self._products[roots >> 32], REMOVED
            next_slot[slot] = next_slot[removed_slot]
            prev_slot[next_slot[slot]] = slot
            changed_slots = np.concatenate([prev_slot[slot], slot])
            levels[0][changed_slots] = (
                self._ranks(symbols[changed_slots], symbols[next_slot[changed_slots]])
                << 32
                | changed_slots
            )
            levels[0][removed_slot] = self.no_merge << 32
            node = np.concatenate([changed_slots, removed_slot])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_key = np.minimum(child_level[node], child_level[node ^ 1])
                node >>= 1
                parent_level[node] = min_key
