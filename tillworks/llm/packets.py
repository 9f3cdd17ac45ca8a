"""Shuffle one record per word of a corpus without the overhead of one Spark row per record.

Each task hash-partitions its records into buckets and emits one row of packed columns (a packet) per
bucket. Spark shuffles and groups those rows as usual. The number of buckets scales with the data, and
hot keys that would skew a bucket are detected up front (`find_hot_keys`) and excluded, so bucket size
stays bounded regardless of the key distribution.

More buckets means fewer records per row. Beyond a terabyte of text, increase
`tasks.WIDE_SLICE_SETTING`: it enlarges both slices and buckets, so packet size grows quadratically with it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    KeyIndex,
    to_list_array,
    hash_to_bucket,
    mix64,
    run_offsets,
    count_by_key,
)
from tillworks.llm.tasks import map_groups, wide_scan, wide_slice_bytes
from tillworks.session import get_parallelism

PACKET_SCHEMA = "bucket int, kind string, columns array<binary>"

MAX_HOT_KEYS = 1 << 18
# A key below this count in every slice is too rare to skew a bucket.
_MIN_HOT_COUNT = 4
_SLICE_BYTES_PER_RECORD = 4
_FILTER_BITS_PER_KEY = 16
_MAX_FILTER_BITS = 1 << 27
# Spark reads Parquet in batches of 4,096 rows, so this gives about a million records per batch.
_BLOCK_RECORDS = 256

Packets = list[pa.Array]


@dataclass(frozen=True)
class RecordCodec:
    """Codec for one kind of record, given its columns' NumPy dtypes. The first column is the partition key."""

    kind: str
    dtypes: tuple[type, ...]

    def pack(
        self, num_buckets: int, *columns: np.ndarray, by: np.ndarray | None = None
    ) -> Packets:
        """Pack records into one packet per bucket. `by` overrides the partition key and is not serialized."""
        bucket_ids = hash_to_bucket(
            mix64(columns[0] if by is None else by), num_buckets
        ).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = run_offsets(bucket_ids[order])
        return self._packets(bucket_ids[order[offsets[:-1]]], offsets, columns, order)

    def blocks(self, *columns: np.ndarray) -> Packets:
        """Pack records into fixed-size, unpartitioned packets for storage and later scans."""
        num_records = len(columns[0])
        offsets = np.append(np.arange(0, num_records, _BLOCK_RECORDS), num_records)
        return self._packets(
            np.zeros(len(offsets) - 1, np.int32),
            offsets,
            columns,
            np.arange(num_records),
        )

    def scan(
        self, packets: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Apply `func` to the decoded columns of each record batch. It must return columns matching `schema`."""
        return wide_scan(
            self.among(packets).select("columns"),
            lambda packed: func(*self._columns(packed)),
            schema,
        )

    def count(self, packets: DataFrame) -> int:
        """Count the records of this kind."""
        (num_bytes,) = (
            self.among(packets).agg(F.sum(F.length(F.col("columns")[0]))).first()
        )
        return (num_bytes or 0) // np.dtype(self.dtypes[0]).itemsize

    def among(self, packets: DataFrame) -> DataFrame:
        """Filter `packets` to those of this kind."""
        return packets.filter(F.col("kind") == self.kind)

    def unpack(self, bucket: pa.Table) -> list[np.ndarray]:
        """Decode all records of this kind in a bucket into column arrays."""
        return self._columns(
            bucket["columns"].filter(pc.equal(bucket["kind"], self.kind))
        )

    def _packets(
        self,
        bucket_ids: np.ndarray,
        offsets: np.ndarray,
        columns: Sequence,
        order: np.ndarray,
    ) -> Packets:
        num_packets = len(bucket_ids)
        num_columns = len(columns)
        by_column = [
            _as_binary(column.astype(dtype, copy=False)[order], offsets)
            for column, dtype in zip(columns, self.dtypes, strict=True)
        ]
        by_packet = pa.concat_arrays(by_column).take(
            np.arange(num_packets * num_columns)
            .reshape(num_columns, num_packets)
            .T.ravel()
        )
        return [
            pa.array(bucket_ids, pa.int32()),
            pa.repeat(self.kind, num_packets),
            to_list_array(by_packet, num_columns * np.arange(num_packets + 1)),
        ]

    def _columns(self, packets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        buffers = pc.list_flatten(packets).to_pylist()
        num_columns = len(self.dtypes)
        return [
            np.frombuffer(b"".join(buffers[i::num_columns]), dtype)
            for i, dtype in enumerate(self.dtypes)
        ]


def concat_packets(*packets: Packets) -> Packets:
    return [pa.concat_arrays(column) for column in zip(*packets)]


def map_buckets(
    packets: DataFrame, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Group packets by bucket and apply `func` to each group. It must return columns matching `schema`."""
    return map_groups(packets, ["bucket"], func, schema)


def estimate_num_buckets(spark: SparkSession, num_records: int) -> int:
    """Estimate the bucket count at which each bucket uses about as much memory as a wide slice of text."""
    return max(
        math.ceil(num_records * _SLICE_BYTES_PER_RECORD / wide_slice_bytes(spark)),
        get_parallelism(spark),
    )


def estimate_num_passes(spark: SparkSession, num_records: int, max_passes: int) -> int:
    """Estimate how many shuffle passes to use to reduce peak disk usage without leaving tasks idle."""
    return min(
        math.ceil(estimate_num_buckets(spark, num_records) / get_parallelism(spark)),
        max_passes,
    )


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter of bounded size. It has no false negatives; false positives rise as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from the `key` column, which must contain uniformly distributed hashes."""
        num_bits = min(
            1 << max(keys.count() * _FILTER_BITS_PER_KEY, 63).bit_length(),
            _MAX_FILTER_BITS,
        )
        bitmap_words = (
            keys.groupBy(F.expr(f"shiftright(key & {num_bits - 1}, 6)"))
            .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, np.int64)
        bits[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
        return cls(bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bit_indices = keys.view(np.int64) & (64 * len(self.bits) - 1)
        return (self.bits[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


@dataclass(frozen=True)
class KeyFrequencies:
    """The most frequent keys in a corpus, lower bounds on their counts, and the total count across all keys."""

    hot: KeyIndex
    hot_counts: np.ndarray
    total: int


def find_hot_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> KeyFrequencies:
    """Count the 64-bit keys that `extract_keys` returns for all texts, and collect the top `MAX_HOT_KEYS`.

    Any other key accounts for at most 1 / `MAX_HOT_KEYS` of the total, plus a few occurrences per slice.
    """

    def count_keys(batch: pa.Array) -> Sequence:
        keys = extract_keys(batch)
        unique_indices, counts = count_by_key(keys)
        is_frequent = counts >= _MIN_HOT_COUNT
        # The row with a null key holds the total count.
        key_column = pa.concat_arrays(
            [
                pa.array(keys[unique_indices[is_frequent]].view(np.int64)),
                pa.nulls(1, pa.int64()),
            ]
        )
        return key_column, np.append(counts[is_frequent], len(keys))

    top_counts = (
        wide_scan(texts, count_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    keys, counts = (column.to_numpy() for column in top_counts.drop_null().columns)
    order = np.argsort(keys.view(np.uint64))
    total = pc.max(top_counts["count"]).as_py() or 0
    return KeyFrequencies(
        KeyIndex.of(keys.view(np.uint64)[order]), counts[order], total
    )


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
