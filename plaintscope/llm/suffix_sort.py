"""Build sparse suffix arrays with a merge sort that compares suffixes by polynomial hash.

Given precomputed prefix hashes, a binary search finds the longest common prefix (LCP) of two suffixes
in logarithmic time, and the next byte determines their order. A hash collision could misplace a
suffix, so the result is verified against the raw bytes and the sort is retried with a new base if needed.
"""

import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plaintscope.llm.arrays import run_offsets

MERSENNE_PRIME = (1 << 31) - 1
_VERIFY_BYTES = 1 << 20


class PrefixHashes:
    """Polynomial prefix hashes for substring equality checks. Collisions can cause false positives."""

    def __init__(self, data: np.ndarray, base: int, modulus: int = MERSENNE_PRIME):
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            powers = np.append(
                powers,
                powers[: len(data) - len(powers)]
                * pow(base, len(powers), modulus)
                % modulus,
            )
        self.data = data
        self.modulus = modulus
        self.powers = powers
        self.sums = np.append(0, np.cumsum(data * powers % modulus) % modulus)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes, capped at `limit`."""
        left_sum = self.sums[left]
        left_power = self.powers[left]
        right_sum = self.sums[right]
        right_power = self.powers[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            hash_diff = (self.sums[left + candidate_lcp] - left_sum) * right_power
            hash_diff -= (self.sums[right + candidate_lcp] - right_sum) * left_power
            lcp = np.where(hash_diff % self.modulus == 0, candidate_lcp, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, comparing the first `depth` bytes."""
        lcp = self.common_extension(left, right, depth - 1)
        return self.data[left + lcp] < self.data[right + lcp]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    modulus: int = MERSENNE_PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by group, then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sorted start offsets and each
    suffix's exact LCP length with the previous suffix in its group, capped at `depth`.
    """
    group_order = np.argsort(groups, kind="stable")
    group_offsets = run_offsets(groups[group_order])
    rng = random.Random(0)
    while True:
        order = _mergesort(
            PrefixHashes(data, rng.randrange(2, modulus), modulus),
            starts[group_order],
            group_offsets,
            depth,
        )
        if (lcp := _verified_overlaps(data, order, group_offsets, depth)) is not None:
            return order, lcp


def _mergesort(
    hashes: PrefixHashes, order: np.ndarray, group_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Merge sort all groups at once, ranking each left-run suffix in the adjacent right run by binary search."""
    group_sizes = np.diff(group_offsets)
    index_in_group = np.arange(len(order)) - np.repeat(group_offsets[:-1], group_sizes)
    group_end = np.repeat(group_offsets[1:], group_sizes)
    run_length = 1
    while run_length < group_sizes.max(initial=0):
        is_left = index_in_group & run_length == 0
        left = np.flatnonzero(is_left)
        right_start = np.minimum(
            left - index_in_group[left] % run_length + run_length, group_end[left]
        )
        low = right_start.copy()
        high = np.minimum(right_start + run_length, group_end[left])
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_after_mid = hashes.precedes(order[mid], order[left[active]], depth)
            low[active[is_after_mid]] = mid[is_after_mid] + 1
            high[active[~is_after_mid]] = mid[~is_after_mid]
            active = active[low[active] < high[active]]
        # Ranks only decrease after a hash collision. The running maximum keeps the result a permutation.
        from_left = np.zeros(len(order), bool)
        from_left[left + np.maximum.accumulate(low) - right_start] = True
        merged = np.empty_like(order)
        merged[from_left], merged[~from_left] = order[is_left], order[~is_left]
        order, run_length = merged, 2 * run_length
    return order


def _verified_overlaps(
    data: np.ndarray, order: np.ndarray, group_offsets: np.ndarray, depth: int
) -> np.ndarray | None:
    """Compute LCP lengths of adjacent suffixes from the raw bytes. Return None if any pair is out of order."""
    lcp = np.zeros(len(order), np.int64)
    non_first_indices = np.delete(np.arange(len(order)), group_offsets[:-1])
    batch_size = _VERIFY_BYTES // depth + 1
    for batch_start in range(0, len(non_first_indices), batch_size):
        indices = non_first_indices[batch_start : batch_start + batch_size]
        windows = sliding_window_view(data, depth)
        prev_starts = order[indices - 1]
        curr_starts = order[indices]
        first_mismatch = (windows[prev_starts] != windows[curr_starts]).argmax(axis=1)
        prev_bytes = data[prev_starts + first_mismatch]
        curr_bytes = data[curr_starts + first_mismatch]
        if (prev_bytes > curr_bytes).any():
            return None
        lcp[indices] = np.where(prev_bytes == curr_bytes, depth, first_mismatch)
    return lcp
