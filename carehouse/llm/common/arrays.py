"""Helpers for ragged arrays stored as flat NumPy arrays, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each array in `values`."""
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]], *(
        np.add.reduceat(column[order], group_starts) for column in values
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * _FIRST_MULTIPLIER
    keys ^= keys >> 27
    keys *= _SECOND_MULTIPLIER
    keys ^= keys >> 31
    return keys


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `size` hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


class KeyHashTable:
    """A linear-probing hash table of distinct 64-bit keys with vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._bits = max((3 * len(keys)).bit_length(), 14)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array the table was built from, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        initial_slots = self._home(keys)
        indices = self._slots.take(initial_slots).astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self._keys.take(indices) != keys))
        step = 1
        while len(pending):
            indices[pending] = probed = self._slots.take(
                initial_slots[pending] + step, mode="wrap"
            )
            pending = pending[(probed >= 0) & (self._keys[probed] != keys[pending])]
            step = step + 1
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)
