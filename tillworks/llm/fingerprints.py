"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, IBM J. Res. Dev. 31(2), 1987).

A text's code points are the coefficients of a polynomial, and its prefix array holds the polynomial's
partial sums modulo a prime. Any span hash can be computed from two entries, so span equality takes
constant time and the longest common extension of two positions takes a binary search. Three 32-bit primes
protect against accidental collisions, but not against adversarial input.

All operators work row by row without a shuffle. Null text is treated as empty, and positions are 0-based code
point offsets. Duplicate rows are kept, empty input gives empty output, and new columns replace any of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    positions_in_row,
    run_offsets,
)
from tillworks.llm.tasks import annotate, whole_text

# The three largest primes below 2^32, and the arbitrary point at which each polynomial is evaluated.
_PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)
_MODULI = np.array(_PRIMES, np.uint64)[:, None]

# Minimum length of an interior match, in code points. Shorter matches also occur between unrelated texts.
_ANCHOR = 16


class PowerTable:
    """Cached modular powers of one base per prime. The table doubles in size as longer texts require."""

    def __init__(self, bases: Sequence[int]) -> None:
        self._bases = bases
        self._table = np.ones((len(_PRIMES), 1), np.uint64)

    def up_to(self, exponent: int) -> np.ndarray:
        while (size := self._table.shape[1]) <= exponent:
            multipliers = np.array(
                [[pow(base, size, prime)] for base, prime in zip(self._bases, _PRIMES)],
                np.uint64,
            )
            self._table = np.hstack([self._table, self._table * multipliers % _MODULI])
        return self._table


class RollingHasher:
    """Computes prefix hashes for successive batches of texts, reusing its power tables."""

    def __init__(self) -> None:
        self._powers = PowerTable(_BASES)
        self._inverse_powers = PowerTable(
            [pow(base, -1, prime) for base, prime in zip(_BASES, _PRIMES)]
        )

    def __call__(self, texts: pa.Array) -> PrefixHashes:
        strings = texts.to_pylist()
        coefficients = (
            np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
                np.uint64
            )
            + 1
        )
        size = len(coefficients)
        sums = np.zeros((len(_PRIMES), size + 1), np.uint64)
        for row, powers, (prime,) in zip(sums, self._powers.up_to(size), _MODULI):
            terms = coefficients * powers[:size]
            # In NumPy, floor division by a scalar is several times faster than modulo.
            terms -= terms // prime * prime
            np.cumsum(terms, out=row[1:])
        return PrefixHashes(
            sums,
            lengths_to_offsets(list(map(len, strings))),
            self._inverse_powers.up_to(size),
        )


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. All methods are vectorized over the batch."""

    def __init__(
        self, sums: np.ndarray, offsets: np.ndarray, inverse_powers: np.ndarray
    ) -> None:
        self._sums = sums
        self._firsts = offsets[:-1]
        self._inverse_powers = inverse_powers
        self.lengths = np.diff(offsets)

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, with one row per prime."""
        starts = self._firsts + starts
        shifted = (self._sums[:, starts + lengths] - self._sums[:, starts]) % _MODULI
        return shifted * self._inverse_powers[:, starts] % _MODULI

    def fingerprints(self) -> list[str]:
        fields = np.vstack(
            [self.lengths.astype(np.uint64), self.span_hashes(0, self.lengths)]
        )
        return [row.tobytes().hex() for row in fields.T.astype(">u4")]

    def room(self, starts: np.ndarray) -> np.ndarray:
        """Return the number of code points remaining from each start, or -1 if it is out of bounds."""
        return np.where(
            (starts >= 0) & (starts <= self.lengths), self.lengths - starts, -1
        )

    def spans_equal(
        self,
        other: PrefixHashes,
        starts: np.ndarray,
        other_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        in_bounds = (lengths >= 0) & (
            lengths <= np.minimum(self.room(starts), other.room(other_starts))
        )
        hashes = self.span_hashes(starts * in_bounds, lengths * in_bounds)
        return in_bounds & (
            hashes == other.span_hashes(other_starts * in_bounds, lengths * in_bounds)
        ).all(axis=0)

    def extensions(
        self,
        other: PrefixHashes,
        positions: np.ndarray,
        other_positions: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary search for the longest common extension of each pair of positions, forwards or backwards."""
        match_lengths = np.zeros_like(self.lengths)
        for bit in reversed(
            range(int(np.minimum(self.lengths, other.lengths).max()).bit_length())
        ):
            candidates = match_lengths + (1 << bit)
            shift = candidates * backwards
            match_lengths = np.where(
                self.spans_equal(
                    other, positions - shift, other_positions - shift, candidates
                ),
                candidates,
                match_lengths,
            )
        return match_lengths

    def anchors(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and per-text salted hash of each `_ANCHOR`-length span in the ranges."""
        offsets = lengths_to_offsets(np.maximum(ends - starts - _ANCHOR + 1, 0))
        row_indices = parent_row_indices(offsets)
        positions = (self._firsts + starts)[row_indices] + positions_in_row(offsets)
        hashes = np.zeros(len(positions), np.uint64)
        for sums, inverse_powers, (prime,) in zip(
            self._sums[:2], self._inverse_powers, _MODULI
        ):
            spans = sums[_ANCHOR:][positions] - sums[positions]
            spans = (spans - spans // prime * prime) * inverse_powers[positions]
            hashes = hashes << np.uint64(32) | spans - spans // prime * prime
        return (
            row_indices,
            positions,
            hashes ^ mix64(np.arange(len(starts)))[row_indices],
        )


def with_fingerprint(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `fingerprint`, a 32-digit hex string encoding the text's length and its three hashes."""
    hasher = RollingHasher()
    return annotate(
        documents,
        [whole_text(text_col)],
        lambda texts: [hasher(texts).fingerprints()],
        "fingerprint string",
    )


def with_span_equality(
    pairs_df: DataFrame,
    left_col: str,
    right_col: str,
    left_start: Column,
    right_start: Column,
    length: Column,
) -> DataFrame:
    """Add `spans_equal`, which is false if either span is out of bounds or has a null start or length."""
    hasher = RollingHasher()

    def compare_spans(
        left_texts: pa.Array, right_texts: pa.Array, *span_columns: pa.Array
    ) -> Sequence:
        return [
            hasher(left_texts).spans_equal(
                hasher(right_texts), *(column.to_numpy() for column in span_columns)
            )
        ]

    inputs = [
        whole_text(left_col),
        whole_text(right_col),
        *map(_position_or_sentinel, (left_start, right_start, length)),
    ]
    return annotate(pairs_df, inputs, compare_spans, "spans_equal boolean")


def with_common_extension(
    pairs_df: DataFrame,
    left_col: str,
    right_col: str,
    left_position: Column,
    right_position: Column,
) -> DataFrame:
    """Add the backward (`before`) and forward (`after`) match lengths from two positions; 0 if out of bounds."""
    hasher = RollingHasher()

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, *position_columns: pa.Array
    ) -> Sequence:
        left = hasher(left_texts)
        right = hasher(right_texts)
        positions = [column.to_numpy() for column in position_columns]
        return left.extensions(right, *positions, backwards=True), left.extensions(
            right, *positions
        )

    inputs = [
        whole_text(left_col),
        whole_text(right_col),
        _position_or_sentinel(left_position),
        _position_or_sentinel(right_position),
    ]
    return annotate(pairs_df, inputs, compute_extensions, "before long, after long")


def compare_versions(
    df: DataFrame, text_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Add the `fingerprint` of `text_col` and a `<version>_match` struct for each of `version_cols`.

    Each struct holds the version's `fingerprint`, the `common_prefix` and non-overlapping `common_suffix` lengths,
    and `likeness`: the fraction of the longer text covered by the prefix, the suffix and interior matches of at
    least 16 code points, even if moved. Only identical texts, including two empty ones, have a `likeness` of 1.
    """
    hasher = RollingHasher()

    def compare_batch(texts: pa.Array, *version_arrays: pa.Array) -> Sequence:
        base_hashes = hasher(texts)
        return [
            base_hashes.fingerprints(),
            *(
                _build_match_struct(base_hashes, hasher(version_texts))
                for version_texts in version_arrays
            ),
        ]

    match_type = "struct<fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>"
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{version}_match` {match_type}" for version in version_cols),
        ]
    )
    return annotate(
        df, list(map(whole_text, [text_col, *version_cols])), compare_batch, schema
    )


def _build_match_struct(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    starts = np.zeros_like(left.lengths)
    max_lengths = np.maximum(left.lengths, right.lengths)
    prefix = left.extensions(right, starts, starts)
    suffix = left.extensions(right, left.lengths, right.lengths, backwards=True)
    suffix = np.minimum(suffix, np.minimum(left.lengths, right.lengths) - prefix)
    matched = prefix + suffix + _count_interior_matches(left, right, prefix, suffix)
    similarity = np.where(
        prefix < max_lengths,
        np.minimum(matched, max_lengths - 1) / np.maximum(max_lengths, 1),
        1.0,
    )
    names = ["fingerprint", "common_prefix", "common_suffix", "likeness"]
    return pa.StructArray.from_arrays(
        [right.fingerprints(), prefix, suffix, similarity], names
    )


def _count_interior_matches(
    left: PrefixHashes, right: PrefixHashes, prefix: np.ndarray, suffix: np.ndarray
) -> np.ndarray:
    """Count matched code points between the common prefix and suffix, taking the minimum over both texts."""

    def count_covered(
        row_indices: np.ndarray, positions: np.ndarray, matched: np.ndarray
    ) -> np.ndarray:
        added_coverage = np.minimum(
            np.diff(positions[matched], prepend=-_ANCHOR), _ANCHOR
        )
        return np.bincount(row_indices[matched], added_coverage, len(prefix))

    (*left_anchors, left_hashes), (*right_anchors, right_hashes) = (
        side.anchors(prefix, side.lengths - suffix) for side in (left, right)
    )
    matched = _match_hashes(left_hashes, right_hashes)
    return np.minimum(
        count_covered(*left_anchors, matched),
        count_covered(
            *right_anchors, _match_hashes(right_hashes, left_hashes[matched])
        ),
    )


def _match_hashes(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Match `hashes` one-to-one against `other_hashes` and return the sorted indices of those that matched."""
    distinct, counts = np.unique(other_hashes, return_counts=True)
    hash_indices = KeyIndex.of(distinct).find(hashes)
    matched = np.flatnonzero(hash_indices >= 0)
    matched = matched[np.argsort(hash_indices[matched], kind="stable")]
    return np.sort(
        matched[
            positions_in_row(run_offsets(hash_indices[matched]))
            < counts[hash_indices[matched]]
        ]
    )


def _position_or_sentinel(number: Column) -> Column:
    return F.coalesce(number.cast("long"), F.lit(-1))
