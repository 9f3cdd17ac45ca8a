"""Detect and remove benchmark contamination in training text.

The benchmark's word windows (n-grams) are broadcast as a hash set and probed with every window of every
document. Each hit is then verified by exact comparison. If the window text fits in one broadcast,
verification runs during the scan, with no shuffle. For larger benchmarks, only the hashes are broadcast (eight
bytes per window) and the few hits are verified by a join. The documents are never rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.kernels import ArrayBroadcast
from tillworks.llm.arrays import GOLDEN_GAMMA, KeyIndex
from tillworks.llm.tasks import (
    annotate,
    with_row_struct,
    checkpointed,
    scan,
    whole_text,
)
from tillworks.llm.words import ALPHANUMERIC, Words
from tillworks.operators.relational import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 32 << 20

_SPANS = "array<struct<start: long, stop: long>>"
_SUMMARY = f"n_words long, n_hit long, hit_spans {_SPANS}"
_FINDINGS = f"{_SUMMARY}, item_ids array<string>"
_HITS = "digest binary, start long, window binary"
_WINDOWS = "hash long, window binary, length int, item_id string"
_BYTES_PER_ENTRY = 40
_HASH_BYTES = 8

Span = tuple[int, int]


@dataclass(frozen=True)
class BenchmarkWindowIndex:
    """Distinct benchmark windows sorted by hash, each with the IDs of the items that contain it."""

    hashes: np.ndarray
    directory: np.ndarray
    windows: pa.Array
    item_ids: pa.Array
    lengths: frozenset[int]

    @classmethod
    def of(cls, windows: pa.Table) -> BenchmarkWindowIndex:
        hashes = windows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        index = KeyIndex.of(hashes[order])
        texts, item_ids = (
            windows[name].take(order).combine_chunks()
            for name in ("window", "item_ids")
        )
        return cls(
            index.keys,
            index.directory,
            texts,
            item_ids,
            frozenset(windows["length"].unique().tolist()),
        )

    def occurrences(self, words: Words) -> Iterator[tuple[int, Span, int]]:
        """Yield (text index, word span, window index) for every verified match."""
        for length, starts, hash_indices in _find_hash_hits(
            KeyIndex(self.hashes, self.directory), self.lengths, words
        ):
            # Windows with colliding hashes are adjacent in the index.
            hash_stops = np.searchsorted(
                self.hashes, self.hashes[hash_indices], "right"
            )
            for start, row_index, low, high in zip(
                starts.tolist(), words.owner(starts).tolist(), hash_indices, hash_stops
            ):
                position = start - int(words.bounds[row_index])
                for window_index in range(low, high):
                    if self.windows[window_index].as_py() == words.phrase(
                        start, length
                    ):
                        yield row_index, (position, position + length), window_index

    def findings(self, texts: pa.Array) -> Sequence:
        words = Words.split(texts, ALPHANUMERIC)
        spans = [[] for _ in range(len(texts))]
        item_ids = [set() for _ in range(len(texts))]
        for row_index, span, window_index in self.occurrences(words):
            spans[row_index].append(span)
            item_ids[row_index].update(self.item_ids[window_index].as_py())
        return *_summarize_spans(words, spans), [sorted(ids) for ids in item_ids]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its full `text` and `benchmark` (`item_id`, `text`).

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. These columns are added,
    replacing any with the same name: `n_words`; `n_hit`, the number of words covered by a matching window;
    `hit_spans`, the merged matches as word ranges [`start`, `stop`); `item_ids`, sorted as strings;
    and `contaminated`, true if there are hits and they cover at least `min_hit_percent` of the words.

    Null text is treated as empty in both inputs. Items with a null ID produce hits but are not listed.
    Duplicate items count once, and duplicate documents are each evaluated and kept. Either input may be empty.
    """
    windows_df = checkpointed(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    entry_bytes = (
        F.octet_length("window")
        + F.octet_length(F.array_join("item_ids", "    "))
        + _BYTES_PER_ENTRY
    )
    num_windows, total_bytes, lengths = windows_df.agg(
        F.count("*"), F.sum(entry_bytes), F.collect_set("length")
    ).first()
    if (total_bytes or 0) <= max_broadcast_bytes:
        broadcast_index = ArrayBroadcast(
            documents.sparkSession.sparkContext,
            BenchmarkWindowIndex.of(windows_df.toArrow()),
        )
        annotated_df = annotate(
            documents,
            [whole_text()],
            lambda texts: broadcast_index.value.findings(texts),
            _FINDINGS,
        )
    else:
        num_buckets = math.ceil(_HASH_BYTES * num_windows / max_broadcast_bytes)
        annotated_df = _verify_hits_by_join(
            documents, windows_df, frozenset(lengths), num_buckets
        )
    return annotated_df.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def remove_documents(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    return (
        find_contamination(with_row_struct(documents, "text"), benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_spans(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every matched span from `text`, keeping all rows. Texts without hits are unchanged."""
    annotated_df = find_contamination(
        with_row_struct(documents, "text"), benchmark, **options
    )
    cleaned_df = annotate(
        annotated_df, [whole_text(), F.col("hit_spans")], _cut_spans, "rest string"
    )
    text = F.when(F.col("n_hit") > 0, F.col("rest")).otherwise(F.col("text"))
    return cleaned_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _verify_hits_by_join(
    documents: DataFrame,
    windows_df: DataFrame,
    lengths: frozenset[int],
    num_buckets: int,
) -> DataFrame:
    """Add the `_FINDINGS` columns, scanning once per hash bucket. Hits are deduplicated across identical texts."""
    digest = F.unhex(F.sha2(whole_text(), 256))

    def find_bucket_hits(bucket: int) -> DataFrame:
        hashes = (
            windows_df.filter(F.pmod("hash", F.lit(num_buckets)) == bucket)
            .select("hash")
            .toArrow()
            .column(0)
            .to_numpy()
        )
        broadcast_index = ArrayBroadcast(
            documents.sparkSession.sparkContext,
            KeyIndex.of(np.sort(hashes.view(np.uint64))),
        )
        texts = documents.select(digest.alias("digest"), whole_text())
        return scan(
            texts,
            lambda *columns: _find_candidate_hits(
                broadcast_index.value, lengths, *columns
            ),
            _HITS,
        )

    verified_df = (
        union_all(map(find_bucket_hits, range(num_buckets)))
        .distinct()
        .hint("rebalance")
        .join(windows_df, "window")
    )
    findings_df = (
        verified_df.selectExpr(
            "digest",
            "struct(start, start + length AS stop) AS span",
            "explode_outer(item_ids) AS id",
        )
        .groupBy("digest")
        .agg(
            F.collect_set("span").alias("spans"),
            F.sort_array(F.collect_set("id")).alias("item_ids"),
        )
    )
    findings_col = F.col("hit_spans")
    findings_df = checkpointed(findings_df, "findings").select(
        F.struct("*").alias("hit_spans")
    )
    joined_df = documents.drop("hit_spans").join(
        findings_df, digest == findings_col["digest"], "left"
    )
    return annotate(
        joined_df.withColumn(
            "item_ids", F.coalesce(findings_col["item_ids"], F.array())
        ),
        [whole_text(), F.coalesce(findings_col["spans"], F.array())],
        lambda texts, spans: _summarize_spans(
            Words.split(texts, ALPHANUMERIC), _span_lists(spans)
        ),
        _SUMMARY,
    )


def _find_hash_hits(
    index: KeyIndex, lengths: frozenset[int], words: Words
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window length with the word offsets of its hash matches and their positions in `index`."""
    for length, hashes in _window_hashes(words, lengths):
        hash_indices = index.find(hashes)
        starts = np.flatnonzero(hash_indices >= 0)
        starts = starts[words.owner(starts) == words.owner(starts + length - 1)]
        yield length, starts, hash_indices[starts]


def _find_candidate_hits(
    index: KeyIndex, lengths: frozenset[int], digests: pa.Array, texts: pa.Array
) -> Sequence:
    words = Words.split(texts, ALPHANUMERIC)
    hits = [
        (start, length)
        for length, starts, _ in _find_hash_hits(index, lengths, words)
        for start in starts.tolist()
    ]
    starts = np.array([start for start, _ in hits], np.int64)
    row_indices = words.owner(starts)
    return (
        digests.take(row_indices),
        starts - words.bounds[row_indices],
        [words.phrase(*hit) for hit in hits],
    )


def _summarize_spans(words: Words, spans: list[list[Span]]) -> Sequence:
    merged_spans = [_merged(row_spans) for row_spans in spans]
    return (
        words.counts,
        [sum(stop - start for start, stop in row_spans) for row_spans in merged_spans],
        merged_spans,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(item_ids: pa.Array, texts: pa.Array) -> Sequence:
        words = Words.split(texts, ALPHANUMERIC)
        starts = np.arange(words.bounds[-1])
        row_indices = words.owner(starts)
        lengths = np.minimum(words.counts, window_words)[row_indices]
        starts = starts[starts + lengths <= words.bounds[row_indices + 1]]
        row_indices = row_indices[starts]
        lengths = lengths[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for length, rolling_hashes in _window_hashes(
            words, frozenset(lengths.tolist())
        ):
            hashes[lengths == length] = rolling_hashes[starts[lengths == length]]
        return (
            hashes.view(np.int64),
            list(map(words.phrase, starts, lengths)),
            lengths,
            item_ids.take(row_indices),
        )

    items_df = benchmark.select(F.col("item_id").cast("string"), whole_text())
    return (
        scan(items_df, extract_windows, _WINDOWS)
        .groupBy("hash", "window", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _window_hashes(
    words: Words, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the rolling hash of the window starting at each word."""
    hashes = rolling_hashes = words.hashes()
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + hashes[length:]


def _span_lists(spans: pa.Array) -> list[list[Span]]:
    return [
        [(span["start"], span["stop"]) for span in row] for row in spans.to_pylist()
    ]


def _merged(spans: list[Span]) -> list[Span]:
    merged_spans: list[Span] = []
    for start, stop in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], stop)
        else:
            merged_spans.append((start, stop))
    return merged_spans


def _cut_spans(texts: pa.Array, spans: pa.Array) -> Sequence:
    words = Words.split(texts, ALPHANUMERIC)
    cleaned_texts, offset = [], 0
    for text, first_word, row_spans in zip(
        texts.cast(pa.binary()).to_pylist(), words.bounds, _span_lists(spans)
    ):
        segment_starts = [
            0,
            *(words.ends[first_word + stop - 1] - offset for _, stop in row_spans),
        ]
        segment_stops = [
            *(words.starts[first_word + start] - offset for start, _ in row_spans),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(
                text[begin:end] for begin, end in zip(segment_starts, segment_stops)
            ).decode()
        )
        offset += len(text) + 1
    return [cleaned_texts]
