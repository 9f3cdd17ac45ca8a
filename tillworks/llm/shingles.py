"""Compute each document's set of word shingles, keeping only those shared with other documents.

Most shingles are unique to one document. They can't appear in any intersection, so they only need to be
counted. Shared shingles are encoded as tokens, with log2 of the frequency in the high bits and a 57-bit hash
in the low bits. Sorting tokens in ascending order therefore gives a globally consistent rare-to-common order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    positions_in_row,
    run_offsets,
    count_by_key,
)
from tillworks.llm.packets import (
    PACKET_SCHEMA,
    KeyFrequencies,
    Packets,
    RecordCodec,
    estimate_num_buckets,
    map_buckets,
    find_hot_keys,
    concat_packets,
)
from tillworks.llm.tasks import whole_text, wide_scan
from tillworks.llm.words import NOT_WHITE_SPACE, Words

_HASH_BITS = 57

_POSTINGS = RecordCodec("postings", (np.uint64, np.int64))
_TOKENS = RecordCodec("tokens", (np.int64, np.int64))
_SIZES = RecordCodec("sizes", (np.int64, np.int64))


def find_shared_shingles(
    documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return `n_shingles` and the sorted shared `tokens` for each `doc_id`.

    `tokens` is empty unless at least `min_percent` percent of the document's shingles are shared.
    Shingles are shuffled by hash to be counted, then the shared ones are shuffled by document id.
    Hot shingles are identified up front and go directly to their documents' buckets.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), whole_text()
    )
    key_frequencies = find_hot_keys(
        texts.drop("doc_id"), lambda batch: hash_shingles(batch, width)[1]
    )
    buckets = estimate_num_buckets(documents.sparkSession, key_frequencies.total)
    posting_packets = wide_scan(
        texts, partial(_emit_postings, key_frequencies, width, buckets), PACKET_SCHEMA
    )
    token_packets = map_buckets(
        posting_packets, partial(_filter_shared_shingles, buckets), PACKET_SCHEMA
    )
    return map_buckets(
        token_packets,
        partial(_collect_document_tokens, min_percent),
        "doc_id long, n_shingles long, tokens array<long>",
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles. A text under `width` words is one shingle."""
    words = Words.split(texts, NOT_WHITE_SPACE)
    hashes = words.hashes()
    row_indices = parent_row_indices(words.bounds)
    positions = positions_in_row(words.bounds)
    remaining = words.counts[row_indices] - positions
    shingles = hashes.copy()
    for step in range(1, width):
        shingles *= GOLDEN_GAMMA
        shingles[:-step] += hashes[step:] * (remaining[:-step] > step)
    is_shingle_start = (remaining >= width) | (positions == 0)
    row_indices = row_indices[is_shingle_start]
    shingles = mix64(shingles[is_shingle_start])
    unique_indices, _ = count_by_key(shingles + row_indices.view(np.uint64))
    unique_indices.sort()
    return row_indices[unique_indices], shingles[unique_indices]


def _emit_postings(
    census: KeyFrequencies, width: int, buckets: int, doc_ids: pa.Array, texts: pa.Array
) -> Packets:
    row_indices, shingles = hash_shingles(texts, width)
    ids = doc_ids.to_numpy()
    hot_indices = census.hot.find(shingles)
    is_hot = hot_indices >= 0
    return concat_packets(
        _SIZES.pack(buckets, ids, np.bincount(row_indices, minlength=len(ids))),
        _TOKENS.pack(
            buckets,
            ids[row_indices[is_hot]],
            _encode_shingle_tokens(
                shingles[is_hot], census.hot_counts[hot_indices[is_hot]]
            ),
        ),
        _POSTINGS.pack(buckets, shingles[~is_hot], ids[row_indices[~is_hot]]),
    )


def _filter_shared_shingles(buckets: int, bucket: pa.Table) -> Packets:
    shingles, ids = _POSTINGS.unpack(bucket)
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    frequencies = np.empty(len(order), np.int64)
    frequencies[order] = np.repeat(counts, counts)
    is_shared = frequencies > 1
    passthrough = bucket.filter(pc.not_equal(bucket["kind"], _POSTINGS.kind))
    return concat_packets(
        _TOKENS.pack(
            buckets,
            ids[is_shared],
            _encode_shingle_tokens(shingles[is_shared], frequencies[is_shared]),
        ),
        [column.combine_chunks() for column in passthrough.columns],
    )


def _collect_document_tokens(min_percent: int, bucket: pa.Table) -> Sequence:
    row_ids, row_sizes = _SIZES.unpack(bucket)
    row_indices, n_shingles = count_by_key(row_ids, row_sizes)
    doc_ids = row_ids[row_indices]

    ids, tokens = _TOKENS.unpack(bucket)
    doc_indices = np.searchsorted(doc_ids, ids).astype(np.min_scalar_type(len(doc_ids)))
    order = np.argsort(tokens)
    order = order[np.argsort(doc_indices[order], kind="stable")]
    unique_indices = order[run_offsets(doc_indices[order], tokens[order])[:-1]]
    n_received, n_shared = (
        np.bincount(indices, minlength=len(doc_ids))
        for indices in (doc_indices, doc_indices[unique_indices])
    )
    # Rows with the same id form one document. Each row emits its own shingles, so subtract the duplicates.
    n_shingles -= n_received - n_shared

    meets_threshold = 100 * n_shared >= min_percent * n_shingles
    return (
        doc_ids,
        n_shingles,
        to_list_array(
            tokens[unique_indices[meets_threshold[doc_indices[unique_indices]]]],
            lengths_to_offsets(n_shared * meets_threshold),
        ),
    )


def _encode_shingle_tokens(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    hashes = (shingles >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    return np.log2(frequencies).astype(np.int64) << _HASH_BITS | hashes
