"""Build suffix arrays over token streams and find long substrings shared across sources."""

from __future__ import annotations

import numpy as np

from tillworks.llm.arrays import parent_row_indices, run_offsets


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes, in lexicographic order of the suffixes.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each iteration
    (Larsson and Sadakane, "Faster Suffix Sorting", Theoretical Computer Science 387, 2007).
    """
    num_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    ranks = np.zeros(num_tokens + 1, np.int64)
    unsorted_indices = np.arange(num_tokens)
    keys = tokens[suffix_array]
    prefix_length = 1
    while len(unsorted_indices):
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        ranks[suffix_array[unsorted_indices]] = np.repeat(
            unsorted_indices[group_offsets[:-1]] + 1, group_sizes
        )
        unsorted_indices = unsorted_indices[np.repeat(group_sizes > 1, group_sizes)]
        tied_suffixes = suffix_array[unsorted_indices]
        keys = (
            ranks[tied_suffixes] * (num_tokens + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, num_tokens)]
        )
        sort_order = np.argsort(keys)
        suffix_array[unsorted_indices], keys, prefix_length = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def count_sources_per_window(
    tokens: np.ndarray, source_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, count the distinct sources in which the same `window_size`-token window starts.

    Suffixes with a common prefix of that length form a contiguous interval of the suffix array.
    """
    suffix_array = build_suffix_array(tokens)
    padded = np.pad(tokens, (0, window_size))
    interval_ids = parent_row_indices(
        run_offsets(*(padded[offset:][suffix_array] for offset in range(window_size)))
    )
    packed_pairs = np.sort(interval_ids << 32 | source_ids[suffix_array])
    counts = np.empty(len(tokens), np.int64)
    counts[suffix_array] = np.bincount(
        packed_pairs[run_offsets(packed_pairs)[:-1]] >> 32
    )[interval_ids]
    return counts


def coverage_mask(start_mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions covered by a `window_size`-token window beginning at any marked start."""
    cumulative_starts = np.cumsum(start_mask)
    return (
        cumulative_starts
        > np.pad(cumulative_starts, (window_size, 0))[: len(cumulative_starts)]
    )
