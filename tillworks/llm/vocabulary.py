"""Load a BPE vocabulary with end-of-word suffixes from a `tokenizers` JSON file and merge in exact rank order."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tillworks.llm.arrays import KeyIndex, to_list_array, lengths_to_offsets, mix64
from tillworks.llm.lexicon import concat_list_groups

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes use vectorized merging; longer ones are merged individually with a heap.
_SHORT_PIECE_LENGTH = 48
# Code points below the combining marks are already in NFC and behave the same in all Unicode versions.
_FIRST_COMBINING_MARK = chr(0x300)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, their merges, and the pre-tokenization rules that split words into pieces."""

    tokens: pa.Array
    # Token id of each byte in non-final and final position within a piece.
    byte_ids: np.ndarray
    end_ids: np.ndarray
    pairs: KeyIndex
    # Merge rank of each entry in `pairs`, followed by the `_NO_MERGE` sentinel.
    ranks: np.ndarray
    # The two input ids and the output id of each merge, indexed by rank.
    merges: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    pattern: str
    text_rules: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a lowercasing byte-level BPE with an end-of-word suffix. Raise ValueError for any other type."""
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE tokenizer with word ends."
            )
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in {**ids, **special_ids}.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        left_ids, right_ids, merged_ids = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        ).T
        keys = _pair_keys(left_ids, right_ids)
        order = np.argsort(keys)
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            byte_ids=np.array([ids[char] for char in BYTE_ALPHABET], np.int32),
            end_ids=np.array([ids[char + suffix] for char in BYTE_ALPHABET], np.int32),
            pairs=KeyIndex.of(keys[order]),
            ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merges=np.stack([left_ids, right_ids]).astype(np.int32),
            merged_ids=merged_ids.astype(np.int32),
            special_ids=special_ids,
            pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            text_rules=json.dumps(
                {
                    **spec,
                    "added_tokens": [],
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                }
            ),
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of words that contain no ASCII whitespace. Each distinct piece is merged once."""
        split = self._splitter()
        special_regex = regex.compile(r"(\L<tokens>)", tokens=[*self.special_ids, " "])

        # Mark special tokens with a leading space, which no other piece contains.
        def split_on_special_tokens(word: str) -> list[str]:
            parts = special_regex.split(word)
            return [
                piece
                for i, part in enumerate(parts)
                for piece in ([f" {part}"] if i % 2 else split(part))
            ]

        pieces = list(
            map(
                (
                    split_on_special_tokens
                    if special_regex.search("\n".join(words))
                    else split
                ),
                words,
            )
        )
        reserved = [f" {token}" for token in self.special_ids]
        encoded = pa.array(
            [*reserved, *chain.from_iterable(pieces)], pa.string()
        ).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [special_ids, self.merge(encoded.dictionary[len(reserved) :])]
        )
        return concat_list_groups(
            ids.take(encoded.indices[len(reserved) :]),
            lengths_to_offsets(list(map(len, pieces))),
        )

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE to each piece's bytes, merging the leftmost lowest-rank pair until no merge applies."""
        offsets = np.frombuffer(
            pieces.buffers()[1], np.int32, len(pieces) + 1, 4 * pieces.offset
        )
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.end_ids[data[offsets[1:] - 1]]

        long_indices = np.flatnonzero(lengths > _SHORT_PIECE_LENGTH)
        pair_ranks = (
            dict(zip(zip(*self.merges.tolist()), count())) if len(long_indices) else {}
        )
        merged = [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]], pair_ranks)
            for i in long_indices
        ]
        result_indices = [long_indices]
        results = [pa.array(merged, pa.list_(pa.int32()))]
        # Each merge shortens a piece by one symbol, so it moves into the batch for the next width.
        active_indices = long_indices[:0]
        rows = np.empty((0, _SHORT_PIECE_LENGTH), np.int32)
        for width in range(_SHORT_PIECE_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            active_indices = np.concatenate([active_indices, new_indices])
            rows = np.vstack(
                [rows, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            done, merged_rows = self._merge_once(rows)
            result_indices.append(active_indices[done])
            results.append(
                to_list_array(rows[done].ravel(), width * np.arange(done.sum() + 1))
            )
            active_indices = active_indices[~done]
            rows = merged_rows
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged rows, and the remaining rows with their next merge applied."""
        height, width = rows.shape
        ranks = np.full((height, width), _NO_MERGE)
        ranks[:, :-1] = self._ranks_of(
            rows[:, :-1].ravel(), rows[:, 1:].ravel()
        ).reshape(height, width - 1)
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(height), positions]
        done = min_ranks == _NO_MERGE
        rows, positions = rows[~done], positions[~done]
        merged_rows = np.where(
            np.arange(width - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
        )
        merged_rows[np.arange(len(positions)), positions] = self.merged_ids[
            min_ranks[~done]
        ]
        return done, merged_rows

    def _merge_long(self, piece: np.ndarray, pair_ranks: dict[tuple, int]) -> list[int]:
        symbols: list[int | None] = [None, *piece.tolist(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def rank_at(left: int) -> int:
            return pair_ranks.get((symbols[left], symbols[next_pos[left]]), _NO_MERGE)

        heap = sorted((rank_at(left), left) for left in range(1, len(piece)))
        while heap and heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == rank_at(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self.merged_ids[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in prev_pos[left], left:
                    heapq.heappush(heap, (rank_at(pos), pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self.ranks[self.pairs.find(_pair_keys(left_ids, right_ids))]

    def _splitter(self) -> Callable[[str], list[str]]:
        """Return a function that normalizes a word and splits it into pieces.

        For non-Latin text, the result depends on the Unicode tables bundled with `tokenizers`, so those
        words go through the library's own normalizer and pre-tokenizer.
        """
        find_pieces = regex.compile(self.pattern).findall
        tokenizer = Tokenizer.from_str(self.text_rules)
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}

        def split(word: str) -> list[str]:
            if word.isascii() or max(word) < _FIRST_COMBINING_MARK:
                return find_pieces(word.lower())
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(word)
            )
            return [
                piece.translate(char_to_byte).encode("latin-1").decode()
                for piece, _ in pieces
            ]

        return split


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return mix64(left_ids.astype(np.int64) << 32 | right_ids)


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model.get("type") == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [(step["type"], step.get("invert")) for step in steps]
        == [("Split", True), ("ByteLevel", None)]
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


BYTE_ALPHABET = _build_byte_alphabet()
