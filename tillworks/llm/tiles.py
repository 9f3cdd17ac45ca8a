"""Per-task step of the Jaccard similarity join, run on a tile of one or two blocks of sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    positions_in_row,
    run_offsets,
)

SET_COLUMNS = ("set_id", "block", "size", "members", "small", "prefix", "tokens")
LINK_SCHEMA = "set_id long, root long, links long"
# Minimum number of prefix tokens that linked sets share, and therefore the size of a prefix subset.
OVERLAP = 2

_LISTS_PER_PRODUCT = 4096

# Parallel arrays with one entry per key of each set: the set's row index in the tile, and the key.
Postings = tuple[np.ndarray, np.ndarray]


def join_tile(tile: pa.Table, min_percent: int) -> tuple[np.ndarray, ...]:
    """Link similar sets between the tile's `low` and `high` blocks, which may be the same block.

    Returns the id of each linked set, the lowest set id in its connected component within the tile,
    and the number of documents it links to.
    """
    tile = tile.sort_by("set_id")
    ids, sizes, members, is_small, block, low, high = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "members", "small", "block", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    prefixes = _entries(tile["prefix"])
    either_large = ~(is_small[left, None] & is_small[right])
    candidates = either_large & (_count_common_keys(prefixes, left, right) >= OVERLAP)
    if not either_large.all():
        candidates |= (
            _count_common_keys(_prefix_pair_keys(prefixes, is_small), left, right) > 0
        )
    if low[0] == high[0]:
        candidates = np.triu(candidates, 1)

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[rows][:, columns]
    overlap = _count_common_keys(_entries(tile["tokens"]), left, right)
    is_similar = 100 * overlap >= min_percent * (
        sizes[left, None] + sizes[right] - overlap
    )
    rows, columns = np.nonzero(candidates & is_similar)
    src, dst = left[rows], right[columns]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, members[dst])
    np.add.at(link_counts, dst, members[src])
    roots = _find_component_roots(src, dst, len(ids))
    is_linked = link_counts > 0
    return ids[is_linked], ids[roots[is_linked]], link_counts[is_linked]


def _entries(lists: pa.ChunkedArray) -> Postings:
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def _prefix_pair_keys(prefixes: Postings, is_small: np.ndarray) -> Postings:
    """Hash each pair of tokens in a small set's prefix into a single key."""
    set_rows, tokens = (column[is_small[prefixes[0]]] for column in prefixes)
    positions = positions_in_row(run_offsets(set_rows))
    second = np.repeat(np.arange(len(set_rows)), positions)
    first = second - 1 - positions_in_row(lengths_to_offsets(positions))
    return set_rows[second], mix64(tokens[first]) * GOLDEN_GAMMA + mix64(tokens[second])


def _count_common_keys(
    postings: Postings, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the keys that each left set shares with each right set other than itself.

    Posting lists are laid out as columns of a binary matrix, so one matrix product scans
    thousands of them for all sets at once.
    """
    set_rows, keys = postings
    order = np.argsort(keys)
    lengths = np.diff(run_offsets(keys[order]))
    posting_rows = set_rows[order][np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    offsets = lengths_to_offsets(lengths)
    counts = np.zeros((len(left), len(right)), np.int64)
    num_sets = np.concatenate([set_rows[-1:], left, right]).max(initial=0) + 1
    for start in range(0, len(lengths), _LISTS_PER_PRODUCT):
        batch = lengths[start : start + _LISTS_PER_PRODUCT]
        matrix = np.zeros((num_sets, len(batch)), np.float32)
        matrix[
            posting_rows[offsets[start] : offsets[start + len(batch)]],
            np.repeat(np.arange(len(batch)), batch),
        ] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in each node's connected component, using tree hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
