"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    positions_in_row,
)

# Word character classes. Both exclude only ASCII characters, so they behave the same on UTF-8 bytes.
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans of the concatenated texts in `data`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, char_class: str, keep_case: bool = False) -> Words:
        """Split texts into maximal runs of `char_class`, lowercasing A-Z unless `keep_case` is set.

        Each text in `data` is terminated by a newline.
        """
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        text_offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        )
        data = terminated.buffers()[2][: text_offsets[-1]].to_pybytes()
        data = data if keep_case else data.lower()
        is_word_byte = np.frombuffer(
            data.translate(_build_membership_table(char_class)), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owner(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    @cached_property
    def _lanes(self) -> np.ndarray:
        """A sliding window over `data` that reads the eight bytes at each offset as a uint64."""
        return np.ndarray(
            len(self.data), "<u8", self.data + bytes(_LANE_BYTES), strides=(1,)
        )

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into a uint64."""
        return (
            self._lanes[self.starts]
            & _LANE_MASKS[np.minimum(self.ends - self.starts, size)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        lanes = self._lanes
        lengths = self.ends - self.starts
        word_hashes = mix64(self.beginnings(_LANE_BYTES))

        long_indices = np.flatnonzero(lengths > _LANE_BYTES)
        tail_lane_counts = (lengths[long_indices] - 1) // _LANE_BYTES
        lane_offsets = lengths_to_offsets(tail_lane_counts)
        word_indices = np.repeat(long_indices, tail_lane_counts)
        byte_offsets = _LANE_BYTES * (positions_in_row(lane_offsets) + 1)
        masks = _LANE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, _LANE_BYTES)
        ]
        tail_hashes = mix64(
            (lanes[self.starts[word_indices] + byte_offsets] & masks)
            ^ mix64(byte_offsets)
        )
        word_hashes[long_indices] += np.add.reduceat(tail_hashes, lane_offsets[:-1])
        return word_hashes + lengths.view(np.uint64) * GOLDEN_GAMMA

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and the offsets of those spaces."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        deltas = np.zeros(len(buffer) + 1, np.int8)
        deltas[self.starts] = 1
        deltas[self.ends + 1] -= 1
        keep_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        return b" " + buffer[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `word_indices` as strings, or all words by default."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if word_indices is None else word_indices)
        )

    def passages(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range [start, stop), preserving the original separators."""
        spans = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.string())

    def phrase(self, first: int, count: int) -> bytes:
        """Return `count` consecutive words starting at index `first`, joined by single spaces."""
        spans = zip(
            self.starts[first : first + count].tolist(),
            self.ends[first : first + count].tolist(),
        )
        return b" ".join([self.data[start:end] for start, end in spans])


def _build_membership_table(char_class: str) -> bytes:
    members = set(re.findall(char_class, bytes(range(256)).decode("latin-1")))
    return bytes(chr(byte) in members for byte in range(256))
