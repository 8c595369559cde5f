"""A hierarchical index for Hamming-distance self-joins over 64-bit codes sorted in Gray order.

Codes adjacent in Gray order share many bits. Each node stores the bits common to all codes in its subtree as a
mask and a pattern, so comparing two nodes gives a lower bound on the distance of all their pairs (Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from popatlas.kernels.chains import label_components

FAN_OUT = 4
PAIRS_PER_BATCH = 8192

_CHILD_A, _CHILD_B = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
_MIXED = -1


class IndexLevel(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def build_levels(codes: np.ndarray) -> list[IndexLevel]:
    """Build the index levels over sorted codes, from the leaves to the root."""
    levels = [IndexLevel(~np.zeros_like(codes), codes)]
    while len(levels[-1].mask) > 1:
        mask, pattern = levels[-1]
        starts = np.arange(0, len(mask), FAN_OUT)
        ones = np.bitwise_and.reduceat(pattern, starts)
        zeros = np.bitwise_and.reduceat(mask & ~pattern, starts)
        levels.append(IndexLevel(ones | zeros, ones))
    return levels


class GrayIndex:
    """An index over codes. Two codes match if, for each (mask, n) in ``tolerances``, at most n masked bits differ."""

    def __init__(self, codes: np.ndarray, tolerances: Sequence[tuple[int, int]]):
        self._order = np.argsort(gray_rank(codes))
        self._levels = build_levels(codes[self._order])
        self._allowances = tolerances
        self.skip_within(np.arange(len(codes)))

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of matching codes in batches."""
        root_node = np.zeros(1, np.int64)
        return self._descend(len(self._levels) - 1, root_node, root_node)

    def skip_within(self, group_ids: np.ndarray) -> None:
        """Exclude pairs of codes with the same group id from further results, including any search in progress."""
        self._groups = [group_ids[self._order]]
        for _ in self._levels[1:]:
            child_groups = self._groups[-1]
            starts = np.arange(0, len(child_groups), FAN_OUT)
            min_group = np.minimum.reduceat(child_groups, starts)
            max_group = np.maximum.reduceat(child_groups, starts)
            self._groups.append(np.where(min_group == max_group, min_group, _MIXED))

    def roots(self) -> np.ndarray:
        """Return, for each code, the lowest index in its connected component of matching codes.

        Nodes whose codes are already connected are skipped, which avoids enumerating every pair in a large cluster.
        """
        root = np.arange(len(self._order))
        for a, b in self.close_pairs():
            if (root[a] != root[b]).any():
                root = label_components(root[a], root[b], len(root))[root]
                self.skip_within(root)
        return root

    def _descend(
        self, height: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        group = self._groups[height]
        spans_groups = (group[a] != group[b]) | (group[a] == _MIXED)
        a, b = a[spans_groups], b[spans_groups]
        if height == 0:
            yield self._order[a], self._order[b]
            return
        mask, pattern = self._levels[height - 1]
        a = (a[:, None] * FAN_OUT + _CHILD_A).ravel()
        b = (b[:, None] * FAN_OUT + _CHILD_B).ravel()
        is_valid = (a <= b) & (b < len(mask))
        a, b = a[is_valid], b[is_valid]
        diff_bits = (pattern[a] ^ pattern[b]) & mask[a] & mask[b]
        for bitmask, max_distance in self._allowances:
            is_close = np.bitwise_count(diff_bits & np.uint64(bitmask)) <= max_distance
            a = a[is_close]
            b = b[is_close]
            diff_bits = diff_bits[is_close]
        for start in range(0, len(a), PAIRS_PER_BATCH):
            yield from self._descend(
                height - 1,
                a[start : start + PAIRS_PER_BATCH],
                b[start : start + PAIRS_PER_BATCH],
            )
