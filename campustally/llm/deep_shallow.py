"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders suffixes by their leading bytes, which resolves most of them. Groups still
tied at a shallow depth have long common prefixes. Each is sorted with a blind trie, which branches
on single bits and reads a whole suffix only once. Every step processes all unresolved groups
together, so that the work is done by array operations.
"""

import numpy as np

from campustally.llm.arrays import (
    sliding_uint64_view,
    segment_ids,
    ranges,
    start_offsets,
)

SHALLOW_DEPTH = 16
MAX_TRIE_SIZE = 32


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` (offsets into ``data``) by the first ``depth`` bytes.

    Returns the suffix array and a mask of entries whose prefix equals that of the previous entry.
    ``depth`` must be at least 8, and every suffix must be at least ``depth`` bytes long.
    """
    keys = sliding_uint64_view(data, ">").astype(np.uint64)
    suffix_array = np.empty_like(suffixes)
    is_tied = np.zeros(len(suffixes), bool)
    offsets, sizes = _multikey_quicksort(
        keys, suffixes, bucket_sizes, depth, suffix_array, is_tied
    )
    deep_suffixes = suffix_array[ranges(offsets, sizes)]
    ranks, is_duplicate = _BlindTries(data, keys, deep_suffixes, sizes, depth).ranks()
    target_indices = np.repeat(offsets, sizes) + ranks
    suffix_array[target_indices], is_tied[target_indices] = deep_suffixes, is_duplicate
    return suffix_array, is_tied


def _multikey_quicksort(
    keys: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    suffix_array: np.ndarray,
    is_tied: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill ``suffix_array`` and ``is_tied``; return offsets and sizes of groups left for the tries.

    Groups too large for a trie are partitioned further, beyond the shallow depth.
    """
    rng = np.random.default_rng(0)
    offsets = start_offsets(sizes)
    prefix_lengths = np.zeros_like(sizes)
    deep_offsets = [offsets[:0]]
    deep_sizes = [sizes[:0]]
    while len(sizes):
        starts = start_offsets(sizes)
        key = keys[suffixes + np.repeat(np.minimum(prefix_lengths, depth - 8), sizes)]
        pivot = np.repeat(key[starts + rng.integers(sizes)], sizes)
        masks = key < pivot, key == pivot, key > pivot
        n_less, n_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks[:2]
        )
        suffixes = np.concatenate([suffixes.compress(mask) for mask in masks])
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + 8, prefix_lengths]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])

        is_identical = (prefix_lengths >= depth) & (sizes > 1)
        is_deep = (
            (prefix_lengths >= SHALLOW_DEPTH)
            & (sizes > 1)
            & (sizes <= MAX_TRIE_SIZE)
            & ~is_identical
        )
        is_done = is_identical | is_deep | (sizes <= 1)
        is_tied[ranges(offsets[is_identical] + 1, sizes[is_identical] - 1)] = True
        deep_offsets.append(offsets[is_deep])
        deep_sizes.append(sizes[is_deep])
        is_suffix_done = np.repeat(is_done, sizes)
        suffix_array[ranges(offsets[is_done], sizes[is_done])] = suffixes[
            is_suffix_done
        ]
        suffixes = suffixes[~is_suffix_done]
        offsets = offsets[~is_done]
        prefix_lengths = prefix_lengths[~is_done]
        sizes = sizes[~is_done]
    return np.concatenate(deep_offsets), np.concatenate(deep_sizes)


class _BlindTries:
    """One compacted binary trie per group of suffixes. Nodes store a bit position but no text.

    With ``n`` suffixes, node ``i`` is the leaf of suffix ``i`` and node ``n + i`` is the branch
    created on its insertion. That branch's children are in links ``2 * i`` and ``2 * i + 1``; links
    from ``2 * n`` onwards hold the roots. Duplicate suffixes share the first occurrence's leaf.
    """

    def __init__(
        self,
        data: np.ndarray,
        keys: np.ndarray,
        suffixes: np.ndarray,
        sizes: np.ndarray,
        depth: int,
    ):
        self._data = data
        self._keys = keys
        self._suffixes = suffixes
        self._count = len(suffixes)
        self._all_bits = 8 * depth
        self._key_offsets = np.minimum(np.arange(0, depth, 8), depth - 8)
        self._roots = 2 * self._count + segment_ids(sizes)
        self._links = np.append(
            np.zeros(2 * self._count, np.int64), starts := start_offsets(sizes)
        )
        self._bit = np.full(2 * self._count, self._all_bits)
        self._weight = np.ones(2 * self._count, np.int64)
        self._equals_before = np.zeros(self._count, np.int64)
        for i in range(1, sizes.max(initial=0)):
            self._insert(starts[sizes > i] + i)

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's rank in its group and whether it equals the one ranked before it."""
        ranks = self._equals_before.copy()
        for active, _, links in self._descend(np.arange(self._count), self._all_bits):
            ranks[active] += (links & 1) * self._weight[self._links[links & ~1]]
        return ranks, self._equals_before > 0

    def _insert(self, new_ids: np.ndarray) -> None:
        """Insert one suffix into each of several tries."""
        link = self._roots[new_ids]
        for active, _, links in self._descend(new_ids, self._all_bits):
            link[active] = links
        bit = self._first_difference(new_ids, self._links[link])

        link = self._roots[new_ids]
        for active, branches, links in self._descend(new_ids, bit):
            self._weight[branches] += 1
            link[active] = links
        node = self._links[link]
        is_equal = bit == self._all_bits
        self._equals_before[new_ids[is_equal]] = self._weight[node[is_equal]]
        self._weight[node[is_equal]] += 1

        new_ids = new_ids[~is_equal]
        node = node[~is_equal]
        link = link[~is_equal]
        bit = bit[~is_equal]
        branch = self._count + new_ids
        side = self._read_bit(new_ids, bit)
        self._bit[branch], self._weight[branch] = bit, self._weight[node] + 1
        self._links[2 * new_ids + side], self._links[2 * new_ids + 1 - side] = (
            new_ids,
            node,
        )
        self._links[link] = branch

    def _descend(self, suffix_ids: np.ndarray, bit_limit: np.ndarray | int):
        """Traverse from the roots through the branches that test bits before ``bit_limit``.

        Each step yields the active indices into ``suffix_ids``, branches visited and links followed.
        """
        limits = np.broadcast_to(bit_limit, suffix_ids.shape)
        active = np.arange(len(suffix_ids))
        links = self._roots[suffix_ids]
        while len(active):
            nodes = self._links[links]
            can_descend = self._bit[nodes] < limits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = 2 * (nodes - self._count) + self._read_bit(
                suffix_ids[active], self._bit[nodes]
            )
            yield active, nodes, links

    def _read_bit(self, suffix_ids: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[suffix_ids] + (bit >> 3)] >> (7 - (bit & 7)) & 1
        )

    def _all_keys(self, suffix_ids: np.ndarray) -> np.ndarray:
        return self._keys[self._suffixes[suffix_ids, None] + self._key_offsets]

    def _first_difference(
        self, suffix_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        key_xor = self._all_keys(suffix_ids) ^ self._all_keys(other_ids)
        column = (key_xor != 0).argmax(axis=1)
        bits = key_xor[np.arange(len(suffix_ids)), column]
        for shift in (1, 2, 4, 8, 16, 32):
            bits |= bits >> shift
        first_diff_bit = 8 * self._key_offsets[column] + 64 - np.bitwise_count(bits)
        return np.where(bits == 0, self._all_bits, first_diff_bit)
