"""Hashing, grouping and ragged array utilities built on flat NumPy arrays.

A ragged array is stored as flat `values` plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map uniformly distributed hashes to bucket ids below `num_buckets`, preserving sort order."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort integer keys ascending, optimized for uniformly distributed hashes.

    Sorting values is much faster than argsort, so the indices are packed into the keys' low bits. A stable
    sort of the nearly sorted result then fixes the few keys that differ only in those bits.
    """
    if keys.dtype != np.uint64:
        return np.argsort(keys)
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count or total weight per distinct key, in ascending key order."""
    order = argsort_hashes(keys)
    offsets = run_offsets(keys[order])
    return order[offsets[:-1]], (
        np.diff(offsets) if weights is None else row_sums(weights[order], offsets)
    )


@dataclass(frozen=True)
class KeyIndex:
    """A hash set of 64-bit hashes with vectorized lookups.

    `keys` is sorted ascending, and `directory` holds the offsets of buckets keyed by the leading bits.
    """

    keys: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, sorted_keys: np.ndarray) -> KeyIndex:
        num_buckets = 4 * len(sorted_keys) + 1
        bucket_sizes = np.bincount(
            hash_to_bucket(sorted_keys, num_buckets), minlength=num_buckets
        )
        return cls(sorted_keys, lengths_to_offsets(bucket_sizes).astype(np.int32))

    def find(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the index of each lookup key in `keys`, or -1 if it is absent."""
        if len(self.keys) == 0:
            return np.full(len(lookup_keys), -1, np.int32)
        last_index = len(self.keys) - 1
        indices = np.minimum(
            self.directory.take(hash_to_bucket(lookup_keys, len(self.directory) - 1)),
            last_index,
        )
        probed_keys = self.keys.take(indices)
        pending = np.flatnonzero((probed_keys < lookup_keys) & (indices < last_index))
        while len(pending):
            indices[pending] = next_indices = indices[pending] + 1
            probed_keys[pending] = next_keys = self.keys.take(next_indices)
            pending = pending[
                (next_keys < lookup_keys[pending]) & (next_indices < last_index)
            ]
        return (indices + 1) * (probed_keys == lookup_keys) - 1
