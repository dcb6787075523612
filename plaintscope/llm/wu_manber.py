"""Search for multiple equal-length patterns (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

Patterns and text are integer sequences. A block is the last few symbols of the window ending at a cursor.
The shift table gives the distance the cursor can advance without skipping a match. When the shift is 0,
the patterns ending in that block are compared with the text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MAX_BLOCK = 3
_MAX_TABLE_BITS = 24
_LANE_LENGTH = 128


class SearchTables(NamedTuple):
    """The shift table, indexed by block hash, and the patterns sorted by their bucket `keys`."""

    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray
    numbers: np.ndarray


def build_tables(patterns: np.ndarray) -> SearchTables:
    """Build the search tables from a matrix with one pattern per row."""
    length = patterns.shape[1]
    block_size = min(_MAX_BLOCK, length)
    table_size = 1 << min(_MAX_TABLE_BITS, (64 * len(patterns)).bit_length())
    symbols = patterns.ravel()
    starts = np.arange(len(patterns)) * length
    shifts = np.full(table_size, length - block_size + 1, np.min_scalar_type(length))
    for end in range(block_size, length + 1):
        shifts[_hash_blocks(symbols, starts + end, block_size, table_size)] = (
            length - end
        )
    keys = _bucket_keys(symbols, starts, length, table_size)
    order = np.argsort(keys)
    return SearchTables(shifts, keys[order], patterns[order], order)


def search(text: np.ndarray, tables: SearchTables) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and original pattern index of every match, including overlapping matches."""
    length = tables.patterns.shape[1]
    starts = _find_candidate_ends(text, tables.shifts, length) - length
    keys = _bucket_keys(text, starts, length, len(tables.shifts))
    entry_indices = np.searchsorted(tables.keys, keys)
    bucket_ends = np.searchsorted(tables.keys, keys, "right")
    matches = [np.empty((2, 0), np.int64)]
    while (is_active := entry_indices < bucket_ends).any():
        starts = starts[is_active]
        entry_indices = entry_indices[is_active]
        bucket_ends = bucket_ends[is_active]
        is_match = (
            sliding_window_view(text, length)[starts] == tables.patterns[entry_indices]
        ).all(axis=1)
        matches.append([starts[is_match], tables.numbers[entry_indices[is_match]]])
        entry_indices = entry_indices + 1
    return tuple(np.hstack(matches))


def _find_candidate_ends(
    text: np.ndarray, shifts: np.ndarray, length: int
) -> np.ndarray:
    """Return the end offsets with a shift of 0. The scan is vectorized across text segments, one cursor each."""
    cursors = np.arange(length, len(text) + 1, _LANE_LENGTH)
    lane_ends = np.minimum(cursors + _LANE_LENGTH, len(text) + 1)
    candidate_ends = [np.empty(0, np.int64)]
    while len(cursors):
        steps = shifts[
            _hash_blocks(text, cursors, min(_MAX_BLOCK, length), len(shifts))
        ]
        candidate_ends.append(cursors[steps == 0])
        cursors = cursors + np.maximum(steps, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidate_ends)


def _bucket_keys(
    symbols: np.ndarray, starts: np.ndarray, length: int, table_size: int
) -> np.ndarray:
    """Combine the suffix and prefix block hashes into a key. The prefix reduces bucket sizes for common suffixes."""
    block_size = min(_MAX_BLOCK, length)
    suffix_hash, prefix_hash = (
        _hash_blocks(symbols, starts + end, block_size, table_size)
        for end in (length, block_size)
    )
    return suffix_hash * table_size + prefix_hash


def _hash_blocks(
    symbols: np.ndarray, ends: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size, 0, -1):
        hashes = (
            hashes + symbols[ends - offset].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    return ((hashes >> 32) * table_size >> 32).view(np.int64)
