"""Merge the token end offsets of two tokenizations of the same bytes, in independent, equal-sized partitions.

The merge is a path through the grid of A's and B's end offsets (Odeh et al., "Merge Path: Parallel Merging Made
Simple", IPDPS Workshops 2012). A binary search along a diagonal finds where the path crosses it, so each
partition can start independently, and all partitions advance in lockstep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets

PIECE_STEPS = 32

_END_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Overlaps:
    """The ordered byte ranges shared by a token `a` and a token `b`, each with its end offset and group ID.

    A group ends where both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    groups: np.ndarray


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged offsets come from A. Ties take A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        take_a = a_ends[middle] <= b_ends[diagonals[active] - 1 - middle]
        low[active[take_a]] = middle[take_a] + 1
        high[active[~take_a]] = middle[~take_a]
    return low


def overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Compute token overlaps from two strictly increasing arrays of end offsets with the same final offset."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    a = find_diagonal_splits(a_ends, b_ends, diagonals)
    b = diagonals - a
    a_offsets, b_offsets = (
        np.concatenate([[0], ends, np.full(partition_size, _END_SENTINEL)])
        for ends in (a_ends, b_ends)
    )
    previous_end = np.maximum(a_offsets[a], b_offsets[b])
    group_counts = np.zeros(len(diagonals), np.int64)

    output = np.empty((4, partition_size, len(diagonals)), np.int64)
    has_bytes = np.empty(output.shape[1:], bool)
    for step in range(partition_size):
        a_end, b_end = a_offsets[1:][a], b_offsets[1:][b]
        end = np.minimum(a_end, b_end)
        output[:, step] = a, b, end, group_counts
        has_bytes[step] = (previous_end < end) & (end < _END_SENTINEL)
        a += a_end <= b_end
        b += a_end > b_end
        group_counts += a_end == b_end
        previous_end = end

    # Convert partition-local group IDs to global IDs. A group left open by one partition continues in the next.
    output[3] += lengths_to_offsets(group_counts)[:-1]
    valid_mask = has_bytes.T.ravel()
    return Overlaps(*(column.T.ravel()[valid_mask] for column in output))
