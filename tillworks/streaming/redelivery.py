"""Exact deduplication of redelivered messages using compact offset bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import MESSAGE_ID_COLUMNS
from tillworks.sources.keyed_table import KeyedTable

_OFFSET_RANGE_SCHEMA = {
    "offset_range": "bigint",
    "topic": "string",
    "msg_partition": "int",
}


class SeenMessages:
    """Tracks seen messages with one bit per offset, in one row per topic, partition and range of 32,768 offsets.

    State never expires, so messages are deduplicated however late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.bitmaps = KeyedTable(
            spark,
            path,
            {**_OFFSET_RANGE_SCHEMA, "bitmap": "binary"},
            list(_OFFSET_RANGE_SCHEMA),
            _merge_bitmaps,
        )

    def first_deliveries(self, raw_messages: DataFrame, batch_id: str) -> DataFrame:
        """Record the batch's offsets and return its distinct messages not seen in earlier batches. Safe to retry."""
        indexed_messages = raw_messages.selectExpr(
            "*",
            "bitmap_bucket_number(msg_offset) AS offset_range",
            "bitmap_bit_position(msg_offset) AS bit",
        )
        self.bitmaps.upsert(
            indexed_messages.groupBy(*_OFFSET_RANGE_SCHEMA).agg(
                F.bitmap_construct_agg("bit").alias("bitmap")
            ),
            batch_id,
        )
        previous_bitmaps = self.bitmaps.last_difference().filter("sign < 0")
        byte_expr = "int(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10))"
        return (
            indexed_messages.join(previous_bitmaps, list(_OFFSET_RANGE_SCHEMA), "left")
            .filter(f"bitmap IS NULL OR getbit({byte_expr}, int(bit % 8)) = 0")
            .select(*raw_messages.columns)
            .dropDuplicates(list(MESSAGE_ID_COLUMNS))
        )


def _merge_bitmaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
