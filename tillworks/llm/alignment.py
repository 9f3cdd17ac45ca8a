"""Align the tokens of two tokenizers, A and B, to transfer labels or logits between them.

Both tokenize the same bytes (`token_bytes`), and their token end offsets are merged using merge-path
partitioning (`merge_path`). Shared token boundaries split a text into groups, and the last A and B tokens
of each group form a link. Alignment runs map-side; only the counts of linked ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import merge_path
from tillworks.llm.arrays import (
    KeyIndex,
    to_list_array,
    mix64,
    parent_row_indices,
    row_sums,
    run_offsets,
)
from tillworks.llm.tasks import annotate, whole_text
from tillworks.llm.token_bytes import ChunkTokenizer, JointEncoder

FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    # Exclusive end offsets of each group, in tokens and bytes.
    "groups": "array<struct<a_end: int, b_end: int, byte_end: int>>",
    # Zero-based indices of every token pair with overlapping byte ranges.
    "overlaps": "array<struct<a: int, b: int, n_bytes: int>>",
    # The last A and B ids of each group, packed as a_id * 2 ** 32 + b_id.
    "links": "array<long>",
    # Token ids by group, formatted as `a1,a2|b1;a3|b2,b3`.
    "notation": "string",
}

# Separator after an id in `notation`: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


def align(
    documents: DataFrame,
    a: ChunkTokenizer,
    b: ChunkTokenizer,
    fields: Sequence[str] = tuple(FIELDS),
    piece_steps: int = merge_path.PIECE_STEPS,
) -> DataFrame:
    """Add the requested `FIELDS` for each full `text`, replacing any columns with the same names.

    Both tokenizers encode the text with a leading space and no special tokens. A text has no tokens if it
    is null or empty, or if either tokenization does not round-trip to the same bytes. Rows are aligned
    independently, so duplicates are preserved and empty input gives empty output.
    """
    batch_fn = partial(_Aligner(a, b, piece_steps).columns, fields)
    return annotate(
        documents,
        [whole_text()],
        batch_fn,
        ", ".join(f"{name} {FIELDS[name]}" for name in fields),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count `links` per (`a_id`, `b_id`) and flag each B id's most frequent pairs as `is_best`."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    pair_counts = counts.selectExpr(
        "int(shiftright(link, 32)) AS a_id", f"int(link & {2**32 - 1}) AS b_id", "count"
    )
    return pair_counts.withColumn(
        "is_best", F.expr("count = max(count) OVER (PARTITION BY b_id)")
    )


def with_link_agreement(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add `n_links`, `n_best` (links flagged `is_best`) and `count_sum` (total `count` over the row's links).

    Links missing from `link_counts` (see `count_links`) contribute 0, and null `links` is treated as empty.
    The counts are broadcast: linked tokens end at the same offset, so one is a suffix of the other and the
    number of pairs is bounded by the size of the vocabularies in bytes.
    """
    table = link_counts.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id", "int(is_best)", "count"
    ).toArrow()
    links, *metrics = (column.to_numpy() for column in table.columns)
    order = np.argsort(mix64(links))
    batch_fn = partial(
        _sum_link_metrics,
        KeyIndex.of(mix64(links[order])),
        [np.append(column[order], 0) for column in metrics],
    )
    return annotate(
        aligned,
        [F.expr("coalesce(links, array())")],
        batch_fn,
        "n_links long, n_best long, count_sum long",
    )


def _sum_link_metrics(
    index: KeyIndex, figures: Sequence[np.ndarray], links: pa.ListArray
) -> Sequence:
    indices = index.find(mix64(links.flatten().to_numpy()))
    offsets = links.offsets.to_numpy()
    return np.diff(offsets), *(
        row_sums(column[indices], offsets - offsets[0]) for column in figures
    )


class _Aligner:
    """Per-task alignment state, reused across slices."""

    def __init__(self, a: ChunkTokenizer, b: ChunkTokenizer, piece_steps: int) -> None:
        self._encoder = JointEncoder([a, b])
        self._piece_steps = piece_steps

    def columns(self, fields: Sequence[str], texts: pa.Array) -> Sequence:
        encodings = self._encoder.encode(texts)
        end_offsets = (
            np.cumsum(lengths[ids.values.to_numpy()])
            for lengths, ids in zip(self._lengths, encodings)
        )
        aligned = _AlignedSlice(
            *encodings,
            merge_path.overlaps(*end_offsets, self._piece_steps),
            self._numerals,
        )
        return [getattr(aligned, name) for name in fields]

    @cached_property
    def _lengths(self) -> list[np.ndarray]:
        return [
            pc.binary_length(tokenizer.spellings).to_numpy().astype(np.int64)
            for tokenizer in self._encoder.cutters
        ]

    @cached_property
    def _numerals(self) -> pa.Array:
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(map(len, self._lengths)))
                for sep in _SEPARATORS
            ]
        )


class _AlignedSlice:
    """The `FIELDS` for a slice of texts, aligned as one sequence since each text ends on a group boundary."""

    def __init__(
        self,
        a_ids: pa.Array,
        b_ids: pa.Array,
        overlaps: merge_path.Overlaps,
        id_strings: pa.Array,
    ) -> None:
        self.a_ids = a_ids
        self.b_ids = b_ids
        self._overlaps = overlaps
        self._numerals = id_strings
        self._a = a_ids.values.to_numpy()
        self._b = b_ids.values.to_numpy()
        self._a_bounds = a_ids.offsets.to_numpy()
        self._b_bounds = b_ids.offsets.to_numpy()
        self._closing = run_offsets(overlaps.groups)[1:] - 1
        self._last_a, self._last_b = (
            overlaps.a[self._closing],
            overlaps.b[self._closing],
        )
        self._group_bounds = np.searchsorted(self._last_a, self._a_bounds)
        self.n_a, self.n_b, self.n_groups = map(
            np.diff, (self._a_bounds, self._b_bounds, self._group_bounds)
        )

    @property
    def groups(self) -> pa.Array:
        text_indices = parent_row_indices(self._group_bounds)
        end_offsets = np.append(0, self._overlaps.ends[self._closing])
        columns = {
            "a_end": self._last_a + 1 - self._a_bounds[text_indices],
            "b_end": self._last_b + 1 - self._b_bounds[text_indices],
            "byte_end": end_offsets[1:] - end_offsets[self._group_bounds[text_indices]],
        }
        return to_list_array(
            pa.record_batch(columns).to_struct_array(), self._group_bounds
        )

    @property
    def overlaps(self) -> pa.Array:
        offsets = np.searchsorted(self._overlaps.a, self._a_bounds)
        text_indices = parent_row_indices(offsets)
        columns = {
            "a": self._overlaps.a - self._a_bounds[text_indices],
            "b": self._overlaps.b - self._b_bounds[text_indices],
            "n_bytes": np.diff(self._overlaps.ends, prepend=0),
        }
        return to_list_array(pa.record_batch(columns).to_struct_array(), offsets)

    @property
    def links(self) -> pa.Array:
        return to_list_array(
            self._a[self._last_a].astype(np.int64) << 32 | self._b[self._last_b],
            self._group_bounds,
        )

    @property
    def notation(self) -> pa.Array:
        a_indices = len(_SEPARATORS) * self._a
        b_indices = len(_SEPARATORS) * self._b
        a_indices[self._last_a] += _SEPARATORS.index("|")
        b_indices[self._last_b] += _SEPARATORS.index(";")
        b_indices[self._b_bounds[1:][self.n_b > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        side_sizes = np.diff(
            np.stack([self._last_a, self._last_b], axis=1), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(side_sizes)), side_sizes.ravel())
        indices = np.empty(len(is_a), np.int32)
        indices[is_a], indices[~is_a] = a_indices, b_indices
        return pc.binary_join(
            to_list_array(
                self._numerals.take(indices), self._a_bounds + self._b_bounds
            ),
            "",
        )
