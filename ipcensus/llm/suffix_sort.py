"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), for use inside tasks.

Multikey quicksort orders the suffixes by their first few bytes. Groups that are still tied share a
long prefix, which quicksort would rescan repeatedly; each is inserted into a blind trie instead,
where a suffix is compared in full only once. Every step is vectorized across all groups in a batch.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ipcensus.llm.arrays import sliding_uint64_view

SHALLOW_BYTES = 24
# As in the paper, a group too large for a trie is partitioned further first.
TRIE_LEAVES = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``depth`` bytes (at least eight).

    Ranks tie only when both match, so ``starts[ranks.argsort()]`` is the suffix array.
    ``buckets`` must be sorted ascending, and ``data`` must have ``depth`` bytes after each start.
    """
    ranks = np.searchsorted(buckets, buckets)
    tied = _multikey_quicksort(data, starts, ranks, depth)
    if len(tied):
        tied = tied[np.argsort(ranks[tied])]
        ranks[tied] += _BlindTries(
            data, starts[tied], ranks[tied], depth
        ).leaves_to_the_left()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place using 8-byte keys and return the suffixes left for the tries."""
    key_view = sliding_uint64_view(data)
    # The last member of a group becomes its pivot, so shuffle the members to randomize pivots.
    members = np.random.default_rng(0).permutation(len(starts))
    group_ranks, groups = np.unique(ranks, return_inverse=True)
    groups = groups[members]
    group_depths = np.zeros_like(group_ranks)
    tied = [members[:0]]
    while len(members):
        keys = key_view[
            starts[members] + np.minimum(group_depths, depth - 8)[groups]
        ].astype("u8")
        pivots = np.empty(len(group_ranks), np.uint64)
        pivots[groups] = keys
        pivots = pivots[groups]
        parts = 3 * groups + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(parts, minlength=3 * len(group_ranks)).reshape(-1, 3)
        part_ranks = (group_ranks[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        part_depths = (group_depths[:, None] + (0, 8, 0)).ravel()
        is_tied = (sizes.ravel() > 1) & (part_depths < depth)
        is_deep = (
            is_tied & (part_depths >= SHALLOW_BYTES) & (sizes.ravel() <= TRIE_LEAVES)
        )
        needs_split = is_tied & ~is_deep

        is_active = needs_split[parts]
        finished = members[~is_active]
        finished_parts = parts[~is_active]
        ranks[finished] = part_ranks[finished_parts]
        tied.append(finished[is_deep[finished_parts]])
        members = members[is_active]
        groups = (np.cumsum(needs_split) - 1)[parts[is_active]]
        group_ranks = part_ranks[needs_split]
        group_depths = part_depths[needs_split]
    return np.concatenate(tied)


class _BlindTries:
    """One binary blind trie per group. A branch stores only the bit at which its leaves differ.

    Inserting suffix ``i`` creates branch ``i``, with children ``links[2 * i]`` and
    ``links[2 * i + 1]``. The roots are stored after the children. A link to leaf ``i`` is encoded
    as ``~i``; equal suffixes share a leaf.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ):
        self.data = data
        self.starts = starts
        self.depth = depth
        suffixes = np.arange(len(starts))
        group_starts = np.searchsorted(groups, groups)
        self.roots = 2 * len(starts) + group_starts
        self.links = np.concatenate([np.full(2 * len(starts), -1), ~suffixes])
        self.bits = np.zeros(len(starts), np.int64)
        self.leaves = np.zeros(len(starts), np.int64)
        positions_in_group = suffixes - group_starts
        for position in range(1, positions_in_group.max() + 1):
            self._insert(np.flatnonzero(positions_in_group == position))

    def leaves_to_the_left(self) -> np.ndarray:
        """Return, for each suffix, the number of distinct smaller suffixes in its group."""
        smaller_counts = np.zeros(len(self.starts), np.int64)
        active = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while (is_branch := nodes >= 0).any():
            active = active[is_branch]
            nodes = nodes[is_branch]
            sides = self._bit(active, self.bits[nodes])
            smaller_counts[active] += sides * self._leaves_below(self.links[2 * nodes])
            nodes = self.links[2 * nodes + sides]
        return smaller_counts

    def _insert(self, new: np.ndarray) -> None:
        """Insert at most one suffix into each trie."""
        closest = ~self.links[self._descend(new, np.full(len(new), 8 * self.depth), 0)]
        prefixes = sliding_window_view(self.data, self.depth)
        byte_diffs = prefixes[self.starts[new]] ^ prefixes[self.starts[closest]]
        lcp_lengths = (byte_diffs != 0).argmax(axis=1)
        first_diff = byte_diffs[np.arange(len(new)), lcp_lengths]
        new = new[first_diff > 0]
        bits = (8 * lcp_lengths + _LEADING_ZEROS[first_diff])[first_diff > 0]

        slots = self._descend(new, bits, 1)
        sides = self._bit(new, bits)
        displaced = self.links[slots]
        self.bits[new], self.leaves[new] = bits, self._leaves_below(displaced) + 1
        self.links[2 * new + sides], self.links[2 * new + 1 - sides] = ~new, displaced
        self.links[slots] = new

    def _descend(
        self, suffixes: np.ndarray, bit_limits: np.ndarray, increment: int
    ) -> np.ndarray:
        """Follow branches that test a bit before ``bit_limits`` and return the link slots reached.

        Adds ``increment`` to the leaf count of every branch traversed.
        """
        slots = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            self.leaves[nodes] += increment
            slots[active] = 2 * nodes + self._bit(suffixes[active], self.bits[nodes])
        return slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))) & 1

    def _leaves_below(self, nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes < 0, 1, self.leaves[nodes])
