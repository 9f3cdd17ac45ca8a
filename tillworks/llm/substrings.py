"""Substring deduplication: remove passages repeated from earlier documents, using one FM-index per shard.

A word is removed if it falls in a window of `min_words` words that also occurs in a document with a lower id.
Querying every shard with every document would be quadratic, so the text is partitioned by content instead:

1. A window's anchor is the minimum hash of its shorter spans, so identical windows have identical anchors
   (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). An anchor shared by two or more documents gets a
   partition key (the `home` column), which is the lowest id among them.
2. Consecutive windows with the same partition key are merged into a passage. This co-locates a text and all
   copies of it in one shard, as long passages.
3. Each shard builds a compressed FM-index of its passages (`fm_index`), queries it with those passages, and
   emits the intervals whose matching statistics reach `min_words`. Only this step detects duplicates, and it
   compares the actual words. Hashes are used only for partitioning.
4. A partition key that is too large for one shard is salted into sub-partitions (`pieces`). Windows that occur
   first in their sub-partition are compared again in the next round, partitioned by the hash of the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    to_list_array,
    mix64,
    parent_row_indices,
    row_sums,
    run_offsets,
    count_by_key,
)
from tillworks.llm.fm_index import FmIndex
from tillworks.llm.tasks import annotate, checkpointed, map_groups, scan, whole_text
from tillworks.llm.words import NOT_WHITE_SPACE, Words
from tillworks.operators.relational import repartition_for_parallelism, union_all
from tillworks.session import get_parallelism

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# The word range [`start`, `stop`) of the row with this id and text digest. `text` is null for a confirmed duplicate.
_PASSAGE_SCHEMA = (
    "doc_id long, digest long, start int, stop int, home long, text string"
)
# Sub-partitions are smaller than a shard by this factor, because several may hash to the same shard.
_PIECES_PER_SHARD = 2


@dataclass(frozen=True)
class RepeatOptions:
    """`min_words` is the minimum duplicate length. The other options affect the plan, but never the result."""

    min_words: int = 13
    # Shorter anchors mean fewer anchors, but more coincidental matches.
    anchor_share: float = 0.6
    shard_words: int = 400_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.anchor_share <= 1:
            raise ValueError(
                "A window needs at least one word, and an anchor must be a part of it."
            )


def remove_repeats(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Add a deduplicated copy of each full `text`, without the passages that also occur under a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so
    a passage is kept only in the first document that contains it, including any repeats within that document.
    The output columns overwrite existing ones of the same name: `n_words`, `n_removed`, `removed_spans` (word
    index ranges [`start`, `stop`)) and `kept_text` (the remaining words joined by single spaces).

    A null text has no words. Rows that share an id are all kept and are not deduplicated against each other.
    Rows with a null id are kept but excluded from matching. Empty input produces empty output.
    """
    spans = F.collect_list(F.struct("start", "stop")).alias("spans")
    spans_df = checkpointed(
        find_repeats(documents, options).groupBy("doc_id", "digest").agg(spans),
        "repeat-spans",
    )
    matched = F.col("removed_spans")
    join_condition = (F.col("doc_id").cast("long") == matched["doc_id"]) & (
        F.xxhash64(whole_text()) == matched["digest"]
    )
    joined_df = documents.drop("removed_spans").join(
        spans_df.select(F.struct("*").alias("removed_spans")), join_condition, "left"
    )
    inputs = [whole_text(), F.coalesce(matched["spans"], F.array())]
    return annotate(
        joined_df,
        inputs,
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_text string",
    )


def find_repeats(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return the duplicate intervals, which may overlap, as `doc_id`, the text's `digest`, `start` and `stop`."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    )
    anchors_df = scan(
        texts, partial(_list_anchors, options), "doc_id long, anchor long"
    )
    id_ranges_df = anchors_df.groupBy("anchor").agg(
        F.min("doc_id").alias("home"), F.max("doc_id").alias("last")
    )
    shared_anchors_df = checkpointed(
        id_ranges_df.filter("home < last").drop("last"), "homes"
    )
    routes_df = (
        anchors_df.join(shared_anchors_df, "anchor")
        .groupBy("doc_id")
        .agg(F.expr("collect_set((anchor, home)) AS routes"))
    )
    routed_df = texts.join(checkpointed(routes_df, "routes"), "doc_id").withColumn(
        "digest", F.xxhash64("text")
    )
    passages_df = checkpointed(
        scan(routed_df, partial(_extract_passages, options), _PASSAGE_SCHEMA),
        "passages",
    )
    return (
        union_all(_find_repeats_by_round(passages_df, options))
        .select("doc_id", "digest", "start", "stop")
        .distinct()
    )


def _find_repeats_by_round(
    passages_df: DataFrame, options: RepeatOptions
) -> Iterator[DataFrame]:
    """Yield each round's duplicates. Few rounds are needed, as each at least halves the documents per window."""
    subpartition_words = options.shard_words / _PIECES_PER_SHARD
    word_count = F.sum(F.col("stop") - F.col("start"))
    num_subpartitions = F.least(
        F.ceil(word_count / subpartition_words), F.floor(F.count_distinct("doc_id") / 2)
    )
    while True:
        (total_words,) = passages_df.agg(F.coalesce(word_count, F.lit(0))).first()
        num_shards = max(
            math.ceil(total_words / options.shard_words),
            get_parallelism(passages_df.sparkSession),
        )
        skewed_keys_df = checkpointed(
            passages_df.groupBy("home")
            .agg(num_subpartitions.alias("pieces"))
            .filter("pieces > 1"),
            "large-homes",
        )
        shard_id = F.expr(
            f"pmod(xxhash64(home, pmod(xxhash64(doc_id), pieces)), {num_shards})"
        )
        sharded_df = repartition_for_parallelism(
            passages_df.join(skewed_keys_df, "home", "left").withColumn(
                "shard", shard_id
            ),
            "shard",
        )
        results_df = checkpointed(
            map_groups(
                sharded_df, ["shard"], partial(_search_shard, options), _PASSAGE_SCHEMA
            ),
            "repeats",
        )
        yield results_df.filter("text IS NULL")
        if skewed_keys_df.isEmpty():
            return
        passages_df = results_df.filter("text IS NOT NULL")


def _span_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the span of `length` words starting at each position. Spans near the end are truncated."""
    padded = np.pad(word_hashes, (0, length))
    rolling_hashes = word_hashes.copy()
    for offset in range(1, length):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(word_hashes)]
    return mix64(rolling_hashes)


def _windows(
    words: Words, options: RepeatOptions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and anchor of every window."""
    anchor_words = math.ceil(options.anchor_share * options.min_words)
    span_hashes = _span_hashes(words.hashes(), anchor_words)
    row_indices = parent_row_indices(words.bounds)
    min_hashes = span_hashes.copy()
    for offset in range(1, options.min_words - anchor_words + 1):
        np.minimum(min_hashes[:-offset], span_hashes[offset:], out=min_hashes[:-offset])
    window_starts = np.flatnonzero(
        np.arange(len(row_indices)) + options.min_words <= words.bounds[1:][row_indices]
    )
    return row_indices[window_starts], window_starts, min_hashes[window_starts]


def _list_anchors(
    options: RepeatOptions, doc_ids: pa.Array, texts: pa.Array
) -> Sequence:
    row_indices, _, anchors = _windows(
        Words.split(texts, NOT_WHITE_SPACE, keep_case=True), options
    )
    run_starts = run_offsets(row_indices, anchors)[:-1]
    return doc_ids.take(row_indices[run_starts]), anchors[run_starts].view(np.int64)


def _extract_passages(
    options: RepeatOptions,
    doc_ids: pa.Array,
    texts: pa.Array,
    routes: pa.Array,
    digests: pa.Array,
) -> Sequence:
    words = Words.split(texts, NOT_WHITE_SPACE, keep_case=True)
    row_indices, window_starts, anchors = _windows(words, options)
    shared_anchors, partition_keys = (
        column.to_numpy() for column in routes.flatten().flatten()
    )
    unique_indices, _ = count_by_key(mix64(shared_anchors))
    matches = KeyIndex.of(mix64(shared_anchors[unique_indices])).find(mix64(anchors))
    row_indices = row_indices[matches >= 0]
    window_starts = window_starts[matches >= 0]
    partition_keys = partition_keys[unique_indices[matches[matches >= 0]]]

    runs = run_offsets(
        row_indices, partition_keys, window_starts - np.arange(len(window_starts))
    )
    row_indices = row_indices[runs[:-1]]
    partition_keys = partition_keys[runs[:-1]]
    starts = window_starts[runs[:-1]]
    stops = window_starts[runs[1:] - 1]
    stops = stops + options.min_words
    row_offsets = words.bounds[row_indices]
    id_columns = doc_ids.take(row_indices), digests.take(row_indices)
    return (
        *id_columns,
        starts - row_offsets,
        stops - row_offsets,
        partition_keys,
        words.passages(starts, stops),
    )


def _search_shard(options: RepeatOptions, shard: pa.Table) -> Sequence:
    """The shard's repeats, and then as passages those windows of divided homes that are still undecided."""
    shard = shard.sort_by("doc_id")
    window_size = options.min_words
    texts = shard["text"].combine_chunks()
    doc_ids = shard["doc_id"].to_numpy()
    words = Words.split(texts, NOT_WHITE_SPACE, keep_case=True)
    passages = to_list_array(words.strings(), words.bounds)
    row_indices = parent_row_indices(words.bounds)
    _, unique_indices = np.unique(
        texts.dictionary_encode().indices.to_numpy(), return_index=True
    )
    index = FmIndex(passages.take(unique_indices), doc_ids[unique_indices])

    # The first document of a partition key has no earlier document to match, so skip searching it.
    _, first_rows, key_indices = np.unique(
        shard["home"].to_numpy(), return_index=True, return_inverse=True
    )
    doc_id_limits = np.where(
        doc_ids > doc_ids[first_rows[key_indices]], doc_ids, doc_ids[0]
    )
    is_duplicate = (
        index.matching_statistics(passages, doc_id_limits, window_size) == window_size
    )
    match_ends = np.flatnonzero(is_duplicate)
    runs = run_offsets(row_indices[match_ends], match_ends - np.arange(len(match_ends)))

    is_salted = pc.is_valid(shard["pieces"]).to_numpy()
    is_window_end = (
        np.arange(len(row_indices)) + 1 - window_size >= words.bounds[row_indices]
    )
    unresolved_starts = (
        np.flatnonzero(is_salted[row_indices] & is_window_end & ~is_duplicate)
        + 1
        - window_size
    )
    starts = np.append(match_ends[runs[:-1]] + 1 - window_size, unresolved_starts)
    stops = np.append(match_ends[runs[1:] - 1] + 1, unresolved_starts + window_size)
    source_rows = row_indices[starts]
    num_duplicates = len(runs) - 1
    shift = shard["start"].to_numpy()[source_rows] - words.bounds[source_rows]
    return (
        doc_ids[source_rows],
        shard["digest"].to_numpy()[source_rows],
        starts + shift,
        stops + shift,
        np.pad(
            _span_hashes(words.hashes(), window_size)[unresolved_starts].view(np.int64),
            (num_duplicates, 0),
        ),
        pa.concat_arrays(
            [
                pa.nulls(num_duplicates, pa.string()),
                words.passages(unresolved_starts, unresolved_starts + window_size),
            ]
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Sequence:
    words = Words.split(texts, NOT_WHITE_SPACE, keep_case=True)
    row_offsets, size = (
        np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy()),
        words.bounds[-1] + 1,
    )
    start_counts, stop_counts = (
        np.bincount(row_offsets + endpoints.to_numpy(), minlength=size)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    row_indices = parent_row_indices(words.bounds)
    runs = run_offsets(row_indices, is_removed)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    row_offsets = words.bounds[row_indices[starts]]
    merged_spans = pa.record_batch(
        {"start": starts - row_offsets, "stop": stops - row_offsets}
    ).to_struct_array()
    kept_indices = np.flatnonzero(~is_removed)
    return (
        words.counts,
        row_sums(is_removed, words.bounds),
        to_list_array(merged_spans, np.searchsorted(starts, words.bounds)),
        pc.binary_join(
            to_list_array(
                words.strings(kept_indices), np.searchsorted(kept_indices, words.bounds)
            ),
            " ",
        ),
    )
