"""Tokenizer adapters that expose a text's token ids and the bytes that each id represents.

In both supported tokenizer types, no token crosses the space that starts a word. Texts are therefore split
into chunks at those spaces, and each task calls the tokenizer libraries only for uncached chunks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillworks.llm.arrays import to_list_array, lengths_to_offsets, row_sums
from tillworks.llm.vocabulary import BYTE_ALPHABET

# A task clears its cache when the cached chunks and their ids exceed this size.
CACHE_BYTES = 24 << 20

_CHUNKS_PER_CALL = 256
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Non-ASCII Unicode whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class ChunkTokenizer(Protocol):
    spellings: pa.Array

    def encode(self, chunks: list[str]) -> pa.ListArray:
        """Return the token ids of each chunk. Every chunk must start with a space."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """Adapter for a byte-level BPE from `tokenizers`. Special tokens in the input are treated as plain text."""

    definition: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(char_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, chunks: list[str]) -> pa.ListArray:
        # Encode chunks together, but break after trailing whitespace so it can't merge with the next chunk.
        stops = [
            i
            for i, chunk in enumerate(chunks, 1)
            if chunk[-1].isspace() or i == len(chunks)
        ]
        ids: list[int] = []
        for start, stop in zip([0, *stops], stops):
            ids += self._tokenizer.encode_batch_fast(
                ["".join(chunks[start:stop])], add_special_tokens=False
            )[0].ids
        id_array = pa.array(ids, pa.int32())
        tokens_and_chunks = self.spellings.take(id_array), pa.array(chunks)
        return to_list_array(
            id_array,
            np.searchsorted(
                *(
                    lengths_to_offsets(pc.binary_length(array).to_numpy())
                    for array in tokens_and_chunks
                )
            ),
        )


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Adapter for a `sentencepiece` model that prepends a space to its input."""

    definition: bytes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def spellings(self) -> pa.Array:
        ids = list(range(self._processor.get_piece_size()))
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for piece, is_byte in zip(
                self._processor.id_to_piece(ids), self._processor.is_byte(ids)
            )
        )

    def encode(self, chunks: list[str]) -> pa.ListArray:
        # The model adds the leading space back, unless the input is empty.
        space_ids = [self._processor.piece_to_id(_SENTENCEPIECE_SPACE)]
        encoded = self._processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return pa.array([ids or space_ids for ids in encoded], pa.list_(pa.int32()))


def load_tokenizer(path: str) -> ChunkTokenizer:
    """Load a tokenizer from a `.json` file (`tokenizers`) or a `.model` file (`sentencepiece`)."""
    content = Path(path).read_bytes()
    if path.endswith(".json"):
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        rewrites_text = spec["normalizer"] or not all(
            token["special"] for token in spec["added_tokens"]
        )
        if (
            rewrites_text
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} is no plain byte-level tokenizer that splits texts into words."
            )
        return ByteLevelTokenizer(content.decode())
    if any(
        b" " in piece.lstrip(b" ")
        for piece in SentencePieceTokenizer(content).spellings.to_pylist()
    ):
        raise ValueError(f"{path} has pieces that reach from one word into the next.")
    return SentencePieceTokenizer(content)


class JointEncoder:
    """Encodes the same texts with several tokenizers, caching the token ids of each chunk."""

    def __init__(
        self, tokenizers: Sequence[ChunkTokenizer], memory_bytes: int = CACHE_BYTES
    ) -> None:
        self.cutters = tokenizers
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode each text with a leading space, returning one array of token ids per tokenizer.

        A text gets no ids if it is empty or fails to round-trip through any one of the tokenizers.
        """
        chunks, offsets = _chunks(texts)
        distinct = chunks.dictionary_encode()
        indices = self._recall(distinct.dictionary)[distinct.indices.to_numpy()]
        is_valid = (row_sums(self._misspelled[indices], offsets) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        indices, offsets = indices[
            np.repeat(is_valid, np.diff(offsets))
        ], lengths_to_offsets(np.diff(offsets) * is_valid)
        chunk_token_ids = (ids.take(indices) for ids in self._ids)
        return [
            to_list_array(ids.values, ids.offsets.to_numpy()[offsets])
            for ids in chunk_token_ids
        ]

    def _forget(self) -> None:
        self._chunks, self._misspelled = pa.array([], pa.string()), np.zeros(0, bool)
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self.cutters]

    def _recall(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct chunks, encoding and caching any misses."""
        if (
            sum(column.nbytes for column in (self._chunks, *self._ids))
            > self._memory_bytes
        ):
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        if len(misses):
            self._learn(misses)
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        batches = [
            chunks[i : i + _CHUNKS_PER_CALL].to_pylist()
            for i in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        is_lossy = np.zeros(len(chunks), bool)
        for index, tokenizer in enumerate(self.cutters):
            ids = pa.concat_arrays(map(tokenizer.encode, batches))
            decoded = pc.binary_join(
                to_list_array(tokenizer.spellings.take(ids.values), ids.offsets), b""
            )
            is_lossy |= pc.not_equal(decoded, chunks.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
            self._ids[index] = pa.concat_arrays([self._ids[index], ids])
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._misspelled = np.append(self._misspelled, is_lossy)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split before every space not preceded by whitespace.

    Returns the chunks and each text's offset into them.
    """
    prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
    text_offsets = np.frombuffer(prefixed.buffers()[1], np.int32, len(prefixed) + 1)
    data = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))

    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data > 0x7F))
    for space in _UNICODE_SPACES:
        matching = after_multibyte
        for lookback, byte in enumerate(reversed(chr(space).encode()), 1):
            matching = matching[data[matching - lookback] == byte]
        is_boundary[matching] = False

    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), prefixed.buffers()[2]],
    )
    return chunks, np.searchsorted(offsets, text_offsets)
