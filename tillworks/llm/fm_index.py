"""A compressed word-level FM-index over one shard's passages, used to compute matching statistics.

See Ferragina and Manzini, "Indexing Compressed Text", Journal of the ACM 52, 2005, and Navarro, "Wavelet
Trees for All", Journal of Discrete Algorithms 25, 2014. The index stores neither the text nor its suffix
array. One wavelet tree stores the Burrows-Wheeler transform in space close to its word entropy. A second
stores the source of every suffix, so that a search can be restricted to earlier sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    positions_in_row,
)
from tillworks.llm.suffix_array import build_suffix_array

# Query texts are split into lanes of this many words, and the search is vectorized across lanes.
LANE_WORDS = 48

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


@dataclass(frozen=True)
class _WaveletLevel:
    """Bit vector with one code bit for every symbol >= `first_symbol`, ordered by code prefix."""

    first_symbol: int
    first_slot: int
    bits: np.ndarray
    ones_before: np.ndarray
    # Per-child offsets that map a rank at this level to a position at the next.
    offsets: np.ndarray

    def ones_up_to(self, slots: np.ndarray) -> np.ndarray:
        positions = slots - self.first_slot
        blocks = positions >> 6
        return self.ones_before[blocks] + np.bitwise_count(
            self.bits[blocks] & _LOW_BITS[positions & 63]
        )


class WaveletTree:
    """Wavelet tree shaped by a canonical prefix code. `code_lengths` must be non-decreasing in symbol order."""

    def __init__(self, sequence: np.ndarray, code_lengths: np.ndarray) -> None:
        self._depth = int(code_lengths[-1])
        self._codes = lengths_to_offsets(1 << self._depth - code_lengths)[:-1]
        self._levels: list[_WaveletLevel] = []
        symbol_offsets = lengths_to_offsets(
            np.bincount(sequence, minlength=len(code_lengths))
        )
        ordered_codes = self._codes[sequence]
        for depth in range(self._depth):
            first_symbol = int(np.searchsorted(code_lengths, depth, "right"))
            start = int(symbol_offsets[first_symbol])
            children = self._children(ordered_codes[start:], depth, first_symbol)
            num_nodes = self._children(self._codes[-1], depth, first_symbol) // 2 + 1
            zeros, ones = (
                np.bincount(children, minlength=2 * num_nodes).reshape(num_nodes, 2).T
            )
            offsets = (
                np.stack(
                    [lengths_to_offsets(ones)[:-1], start + np.cumsum(zeros)], axis=1
                )
                .ravel()
                .astype(np.int32)
            )

            is_one = (children & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view(np.uint64)
            self._levels.append(
                _WaveletLevel(
                    first_symbol,
                    start,
                    bits,
                    lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32),
                    offsets,
                )
            )
            ranks = np.cumsum(is_one) - is_one
            targets = (
                np.where(is_one, ranks, np.arange(start, len(ordered_codes)) - ranks)
                + offsets[children]
            )
            ordered_codes[targets] = ordered_codes[start:].copy()

    @property
    def nbytes(self) -> int:
        arrays = (
            part
            for level in self._levels
            for part in (level.bits, level.ones_before, level.offsets)
        )
        return self._codes.nbytes + sum(array.nbytes for array in arrays)

    def descend(
        self, symbols: np.ndarray, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each (start, stop) column of `ranges` down to the leaf for its symbol.

        Return the positions of the symbol's in-range occurrences in the stably sorted sequence, and
        the count of smaller symbols in the range.
        """
        order = np.argsort(symbols)
        symbols = symbols[order]
        ranges = ranges.take(order, axis=1)
        smaller_counts = np.zeros(len(order), np.int64)
        codes = self._codes[symbols]
        level_starts = np.searchsorted(
            symbols, [level.first_symbol for level in self._levels]
        )
        for depth, (level, start) in enumerate(
            zip(self._levels, level_starts[level_starts < len(order)])
        ):
            children = self._children(codes[start:], depth, level.first_symbol)
            ones = level.ones_up_to(ranges[:, start:])
            zeros = ranges[:, start:] - ones
            is_one = children & 1
            smaller_counts[start:] += is_one * (zeros[1] - zeros[0])
            ranges[:, start:] = (
                zeros + is_one * (ones - zeros) + level.offsets[children]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return ranges.take(inverse_order, axis=1), smaller_counts[inverse_order]

    def _children(self, codes: np.ndarray, depth: int, first_symbol: int) -> np.ndarray:
        return codes - self._codes[first_symbol] >> self._depth - depth - 1


class FmIndex:
    """FM-index over one or more tokenized passages. `sources` gives the numeric source ID of each passage."""

    def __init__(self, passages: pa.ListArray, sources: np.ndarray) -> None:
        words = passages.flatten().dictionary_encode()
        lengths = passages.value_lengths().to_numpy()
        # Terminate each passage with an empty-string sentinel so that matches can't cross passage boundaries.
        text = np.insert(
            words.indices.to_numpy(), np.cumsum(lengths), len(words.dictionary)
        )
        counts = np.bincount(text)
        by_frequency = np.argsort(-counts, kind="stable")
        self._vocabulary = pa.concat_arrays([words.dictionary, pa.array([""])]).take(
            by_frequency
        )
        text = np.argsort(by_frequency)[text]

        self._size = len(text)
        suffixes = build_suffix_array(text)
        code_lengths = np.ceil(np.log2(len(text) / counts[by_frequency])).astype(
            np.int64
        )
        self._transform = WaveletTree(text[suffixes - 1], code_lengths)
        self._sources, ranks = np.unique(sources, return_inverse=True)
        fixed_code_lengths = np.full(
            len(self._sources) + 1, len(self._sources).bit_length()
        )
        self._origins = WaveletTree(
            np.repeat(ranks, lengths + 1)[suffixes], fixed_code_lengths
        )

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (
                self._vocabulary,
                self._transform,
                self._sources,
                self._origins,
            )
        )

    def matching_statistics(
        self, texts: pa.ListArray, source_cutoffs: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word, among source IDs below its text's cutoff.

        Lengths are capped at `max_length`. Each lane searches backwards from its last unresolved word until
        the match fails. This also resolves every word at which the match is already `max_length` words long.
        """
        symbols = (
            pc.index_in(texts.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        row_indices = parent_row_indices(offsets)
        source_limits = np.searchsorted(self._sources, source_cutoffs)
        lane_start = np.flatnonzero(
            (positions_in_row(offsets) % LANE_WORDS == 0)
            & (source_limits[row_indices] > 0)
        )
        lane_stop = np.minimum(
            lane_start + LANE_WORDS, offsets[row_indices[lane_start] + 1]
        )
        lower_bound, source_limit = (
            np.maximum(lane_start + 1 - max_length, offsets[row_indices[lane_start]]),
            source_limits[row_indices[lane_start]],
        )

        match_stops = np.arange(1, len(symbols) + 1)
        match_starts = match_stops.copy()
        full_range = np.array([[0], [self._size]])
        cursor, ranges = lane_stop.copy(), full_range.repeat(len(lane_stop), axis=1)
        while len(cursor):
            ranges, extended = self._extend(symbols[cursor - 1], ranges, source_limit)
            cursor -= extended
            match_starts[lane_stop - 1] = cursor
            lane_stop = np.where(
                extended, lane_stop, np.minimum(lane_stop, cursor + max_length) - 1
            )
            cursor, ranges = np.where(extended, cursor, lane_stop), np.where(
                extended, ranges, full_range
            )
            active = np.flatnonzero((lane_stop > lane_start) & (cursor > lower_bound))
            if len(active) < len(cursor):
                lane_start, lane_stop, lower_bound, source_limit, cursor = (
                    column[active]
                    for column in (
                        lane_start,
                        lane_stop,
                        lower_bound,
                        source_limit,
                        cursor,
                    )
                )
                ranges = ranges.take(active, axis=1)
        return np.minimum(
            match_stops - np.minimum.accumulate(match_starts[::-1])[::-1], max_length
        )

    def _extend(
        self, symbols: np.ndarray, ranges: np.ndarray, source_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step. Return the new ranges and whether each matches a source below its limit."""
        new_ranges, _ = self._transform.descend(np.maximum(symbols, 0), ranges)
        sizes = new_ranges[1] - new_ranges[0]
        extended = (symbols >= 0) & (sizes > 0)
        # Only recheck ranges that shrank: an unchanged occurrence count means the sources are unchanged.
        narrowed = np.flatnonzero(extended & (sizes < ranges[1] - ranges[0]))
        extended[narrowed] = (
            self._origins.descend(
                source_limits[narrowed], new_ranges.take(narrowed, axis=1)
            )[1]
            > 0
        )
        return new_ranges, extended
