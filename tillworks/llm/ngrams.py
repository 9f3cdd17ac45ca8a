"""Hashed n-gram features used by `quality`: one feature set for style and one for wording."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import GOLDEN_GAMMA, hash_to_bucket, mix64
from tillworks.llm.words import ALPHANUMERIC, NOT_WHITE_SPACE, Words

# Bucket counts for word unigrams, word bigrams and word-shape bigrams.
_STYLE_BUCKETS = (1 << 17, 1 << 16, 1 << 14)
_WORDING_BUCKETS = 1 << 20
_STEM_BYTES = (4, 5, 6, 8)


@dataclass(frozen=True)
class NgramHasher:
    """A feature hasher that maps texts to feature indices in `[0, buckets)`.

    `of` returns a matrix with one row per n-gram type and one column per word, plus each text's word offsets.
    """

    buckets: int
    of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _hash_style_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the unigram, bigram and word-shape bigram ending at each word, preserving case and punctuation."""
    words = Words.split(texts, NOT_WHITE_SPACE, keep_case=True)
    hashes = words.hashes()
    previous_hashes = _lag_within_text(hashes, words)
    # A shape encodes a word's first and last byte classes and whether it repeats the previous word. Shapes
    # distinguish all-caps text, lists and repeated words from prose, even for words too rare to have counts.
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    shapes = mix64(
        (
            byte_classes[words.starts].astype(np.int64) << 8
            | byte_classes[words.ends - 1]
        )
        << 1
        | (hashes == previous_hashes)
    )
    ngram_hashes = (
        hashes,
        mix64(previous_hashes * GOLDEN_GAMMA + hashes),
        mix64(_lag_within_text(shapes, words) * GOLDEN_GAMMA + shapes),
    )
    bucket_offsets = np.cumsum([0, *_STYLE_BUCKETS])
    feature_indices = [
        offset + hash_to_bucket(*hash_args)
        for offset, *hash_args in zip(bucket_offsets, ngram_hashes, _STYLE_BUCKETS)
    ]
    return np.stack(feature_indices), words.bounds


def _hash_word_prefixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the prefixes of each lowercased word, so that inflected forms share features."""
    words = Words.split(texts, ALPHANUMERIC)
    prefix_hashes = [
        mix64(words.beginnings(size) * GOLDEN_GAMMA + np.uint64(size))
        for size in _STEM_BYTES
    ]
    return hash_to_bucket(np.stack(prefix_hashes), _WORDING_BUCKETS), words.bounds


def _lag_within_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    previous = np.roll(values, 1)
    previous[words.bounds[:-1][words.counts > 0]] = 0
    return previous


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))

STYLE_HASHER = NgramHasher(sum(_STYLE_BUCKETS), _hash_style_ngrams)
WORDING_HASHER = NgramHasher(_WORDING_BUCKETS, _hash_word_prefixes)
