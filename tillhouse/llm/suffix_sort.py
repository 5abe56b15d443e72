"""Deep-shallow sorting of byte strings (Manzini and Ferragina, 2004).

Multikey quicksort orders most strings by their first few words. Strings that are still tied tend to
have much longer common prefixes, which quicksort would scan repeatedly. These are sorted with blind
tries, which inspect only the bits where strings differ. Both phases are vectorized across groups so
that the work runs in NumPy rather than Python.

Each string is represented as a row of unsigned 64-bit words, packed 8 bytes per word, big-endian.
"""

import numpy as np

from tillhouse.llm.arrays import run_start_mask

SHALLOW_WORDS = 4


def pack_words(strings: np.ndarray) -> np.ndarray:
    """Pack byte rows into 64-bit words, preserving sort order. Row length must be a multiple of 8."""
    return np.ascontiguousarray(strings).view(">u8").astype(np.uint64)


def deep_shallow_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending sort indices and each row's longest common prefix with the previous, in bytes."""
    order, is_group_start = _multikey_quicksort(
        strings, min(SHALLOW_WORDS, strings.shape[1])
    )
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    if len(tied):
        tries = _BlindTries(strings[order[tied]], is_group_start[tied])
        order[tied] = order[tied][np.argsort(tries.ranks())]
    sorted_strings = strings[order]
    return order, np.append(
        0, _first_different_bit(sorted_strings[1:], sorted_strings[:-1]) // 8
    )


def _multikey_quicksort(
    strings: np.ndarray, depth_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices by the first `depth_limit` words, and a mask of where tie groups start.

    Each iteration does a three-way partition of every unresolved group around a random pivot word.
    Only the partition equal to the pivot advances to the next word.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(strings))
    active = np.arange(len(strings))
    depth = np.zeros(len(strings), np.int64)
    is_group_start = active == 0
    while len(active):
        starts = np.flatnonzero(is_group_start[active])
        group_ids = np.cumsum(is_group_start[active]) - 1
        word = strings[order[active], depth]
        pivot = word[rng.integers(starts, np.append(starts[1:], len(active)))][
            group_ids
        ]
        partition_ids = 3 * group_ids + (word >= pivot) + (word > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active], partition_ids = (
            order[active[permutation]],
            partition_ids[permutation],
        )
        is_group_start[active] = is_start = run_start_mask(partition_ids)
        depth += partition_ids % 3 == 1
        unresolved = ~(is_start & np.append(is_start[1:], True)) & (depth < depth_limit)
        active = active[unresolved]
        depth = depth[unresolved]
    return order, is_group_start


class _BlindTries:
    """One binary blind trie for each group of consecutive strings.

    An internal node stores only the index of its branching bit. The children of node `n` are in
    slots `2n` and `2n + 1`, where `~s` encodes the leaf for string `s`. The first string in a group
    needs no internal node, so its first slot stores the root. Every other inserted string adds a
    node with the same index as the string.
    """

    def __init__(self, strings: np.ndarray, is_group_start: np.ndarray):
        self._strings = strings
        self._firsts = np.flatnonzero(is_group_start)
        self._root_slot = 2 * self._firsts[np.cumsum(is_group_start) - 1]
        self._bit = np.zeros(len(strings), np.int64)
        self._slots = np.repeat(~np.arange(len(strings)), 2)
        self._leaf = np.arange(len(strings))
        pending = np.random.default_rng(0).permutation(np.flatnonzero(~is_group_start))
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank in left-to-right leaf order. Equal strings share a rank."""
        levels = []
        slots = 2 * self._firsts
        while len(slots := slots[self._slots[slots] >= 0]):
            left = 2 * self._slots[slots]
            levels.append((slots, left))
            slots = np.concatenate([left, left + 1])
        leaf_counts = np.ones(len(self._slots), np.int64)
        for slots, left in reversed(levels):
            leaf_counts[slots] = leaf_counts[left] + leaf_counts[left + 1]
        first_rank = np.full(len(self._slots), -1)
        first_rank[2 * self._firsts] = self._firsts
        for slots, left in levels:
            first_rank[left] = first_rank[slots]
            first_rank[left + 1] = first_rank[slots] + leaf_counts[left]
        is_leaf = (self._slots < 0) & (first_rank >= 0)
        ranks = np.empty(len(self._strings), np.int64)
        ranks[~self._slots[is_leaf]] = first_rank[is_leaf]
        return ranks[self._leaf]

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Insert at most one string per slot and return the rows deferred to the next iteration.

        A blind search reaches the leaf with the longest common prefix. Comparing the string with
        that leaf gives its branching bit.
        """
        num_bits = 64 * self._strings.shape[1]
        closest = ~self._slots[self._descend(rows, np.full(len(rows), num_bits))]
        branch_bits = _first_different_bit(self._strings[rows], self._strings[closest])
        is_duplicate = branch_bits == num_bits
        self._leaf[rows[is_duplicate]] = closest[is_duplicate]
        rows = rows[~is_duplicate]
        branch_bits = branch_bits[~is_duplicate]
        slots, selected = np.unique(self._descend(rows, branch_bits), return_index=True)
        nodes = rows[selected]
        self._bit[nodes] = branch_bits[selected]
        side = self._bit_of(nodes, branch_bits[selected])
        self._slots[2 * nodes + 1 - side] = self._slots[slots]
        self._slots[slots] = nodes
        return np.delete(rows, selected)

    def _descend(self, rows: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot each string reaches by following nodes that branch before its bit limit."""
        slots = self._root_slot[rows]
        active = np.arange(len(rows))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._bit[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit_of(rows[active], self._bit[nodes])
        return slots

    def _bit_of(self, rows: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._strings[rows, bit_indices >> 6].view(np.int64) >> (~bit_indices & 63)
            & 1
        )


def _first_different_bit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first differing bit per row, or the bit length if the rows are equal."""
    diff = left ^ right
    word_idx = (diff != 0).argmax(axis=1)
    smeared = diff[np.arange(len(word_idx)), word_idx]
    for shift in (1, 2, 4, 8, 16, 32):
        smeared |= smeared >> shift
    return np.where(
        smeared == 0,
        64 * left.shape[1],
        64 * (word_idx + 1) - np.bitwise_count(smeared),
    )
