"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over many groups of suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
SHALLOW_BYTES = 32
TRIE_SUFFIXES = 16


def deep_shallow_ranks(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, limit: int
) -> np.ndarray:
    """Sort each group of suffixes by the first ``limit`` bytes and return each suffix's rank in the suffix array.

    ``starts`` holds consecutive groups of the given ``sizes``. Tied suffixes share their lowest rank. Multikey
    quicksort partitions the groups one word at a time. Groups still tied at the shallow depth are sorted with
    blind tries once they are small enough, so a long common prefix is compared only once.
    """
    words = sliding_window_view(text, WORD_BYTES).view(">u8")[:, 0]
    rng = np.random.default_rng(0)
    rank = np.empty(len(starts), np.int64)
    suffix = np.arange(len(starts))
    group_rank = np.cumsum(sizes) - sizes
    depth = np.zeros(len(sizes), np.int64)
    deep_suffixes = [suffix[:0]]
    deep_sizes = [sizes[:0]]
    while len(sizes):
        is_sorted = (sizes == 1) | (depth >= limit)
        is_deep = ~is_sorted & (depth >= SHALLOW_BYTES) & (sizes <= TRIE_SUFFIXES)
        deep_suffixes.append(suffix[np.repeat(is_deep, sizes)])
        deep_sizes.append(sizes[is_deep])
        rank[suffix] = np.repeat(group_rank, sizes)
        is_active = ~(is_sorted | is_deep)
        suffix = suffix[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        group_rank = group_rank[is_active]
        depth = depth[is_active]

        offsets = np.cumsum(sizes) - sizes
        key = words[
            starts[suffix] + np.repeat(np.minimum(depth, limit - WORD_BYTES), sizes)
        ].astype(np.uint64)
        pivot = np.repeat(key[offsets + (rng.random() * sizes).astype(np.int64)], sizes)
        partition = (
            np.repeat(3 * np.arange(len(sizes)), sizes) + (key >= pivot) + (key > pivot)
        )
        suffix = suffix[np.argsort(partition, kind="stable")]
        counts = np.bincount(partition)
        nonempty_partitions = np.flatnonzero(counts)
        group, side = np.divmod(nonempty_partitions, 3)
        sizes = counts[nonempty_partitions]
        group_rank = (group_rank - offsets)[group] + np.cumsum(sizes) - sizes
        depth = depth[group] + WORD_BYTES * (side == 1)

    if len(deep_indices := np.concatenate(deep_suffixes)):
        tails = sliding_window_view(text, limit - SHALLOW_BYTES)[
            starts[deep_indices] + SHALLOW_BYTES
        ]
        rank[deep_indices] += _BlindTries(tails, np.concatenate(deep_sizes)).ranks()
    return rank


class _BlindTries:
    """One binary trie per group of strings, whose nodes store only the position of their branching bit.

    Inserting string s creates node s, with its children in slots 2s and 2s + 1. The roots follow those slots.
    A slot holds a node index or, for a leaf, the bitwise complement of a string index.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        n_strings = len(strings)
        offsets = np.cumsum(sizes) - sizes
        self.strings = strings
        self.n_bits = 8 * strings.shape[1]
        self.root = np.repeat(2 * n_strings + np.arange(len(sizes)), sizes)
        self.slots = np.concatenate([np.zeros(2 * n_strings, np.int64), ~offsets])
        self.n_below = (self.slots < 0).astype(np.int64)
        self.branch = np.zeros(n_strings, np.int64)
        for i in range(1, sizes.max()):
            self._insert(offsets[sizes > i] + i)

    def ranks(self) -> np.ndarray:
        """Return, for each string, the number of smaller strings in its trie."""
        rank = np.zeros(len(self.root), np.int64)
        slot = self.root.copy()
        for active in self._descend(
            np.arange(len(slot)), slot, np.full(len(slot), self.n_bits)
        ):
            rank[active] += (slot[active] & 1) * self.n_below[slot[active] & ~1]
        return rank

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert each string by descending to a leaf, comparing with it, and branching at the first differing bit."""
        slot = self.root[string_ids]
        for _ in self._descend(string_ids, slot, np.full(len(slot), self.n_bits)):
            pass
        difference = self.strings[string_ids] ^ self.strings[~self.slots[slot]]
        byte_index = (difference != 0).argmax(axis=1)
        diff_bits = difference[np.arange(len(byte_index)), byte_index]
        mismatch = np.where(
            diff_bits,
            8 * byte_index + 8 - np.frexp(diff_bits.astype(np.float32))[1],
            self.n_bits,
        )

        slot = self.root[string_ids]
        self.n_below[slot] += 1
        for active in self._descend(string_ids, slot, mismatch):
            self.n_below[slot[active]] += 1
        string_ids = string_ids[diff_bits != 0]
        slot = slot[diff_bits != 0]
        mismatch = mismatch[diff_bits != 0]
        leaf = 2 * string_ids + self._bit(string_ids, mismatch)
        self.slots[leaf], self.n_below[leaf] = ~string_ids, 1
        self.slots[leaf ^ 1], self.n_below[leaf ^ 1] = (
            self.slots[slot],
            self.n_below[slot] - 1,
        )
        self.slots[slot], self.branch[string_ids] = string_ids, mismatch

    def _descend(self, string_ids: np.ndarray, slot: np.ndarray, stop_bit: np.ndarray):
        """Advance ``slot`` in place past nodes that branch before ``stop_bit``, yielding the indices advanced at each step."""
        active = np.arange(len(slot))
        while len(active):
            node = self.slots[slot[active]]
            can_descend = (node >= 0) & (self.branch[node] < stop_bit[active])
            active = active[can_descend]
            node = node[can_descend]
            slot[active] = 2 * node + self._bit(string_ids[active], self.branch[node])
            yield active

    def _bit(self, string_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.strings[string_ids, position >> 3] >> (7 - (position & 7)) & 1
