"""Bucket sales and sale lines by sale ID for the batch jobs that join them.

The shuffle on sale ID happens once, here. Marts, line facts, reconciliation, training and batch scoring
can then join headers to lines and group lines into baskets within each bucket.
"""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import functions as F

from tillworks.schemas import ENTITIES, SALE_LINES, SALES, Entity
from tillworks.session import map_concurrently, get_parallelism
from tillworks.sources.buckets import write_bucketed
from tillworks.sources.tables import Tables

log = logging.getLogger(__name__)

LINES_PER_BUCKET = 10_000_000


def bucket_by_sale(
    tables: Tables, folder: str, bucket_lines: int = LINES_PER_BUCKET
) -> int | None:
    """Copy the entity tables to a new folder, co-bucketing sales and lines, and return the bucket count.

    Spark can only split a skewed key during a shuffle. If a single sale exceeds the target bucket size,
    the tables are therefore written unbucketed and the result is None.
    """
    line_counts_df = tables.lines.groupBy("sale_id").count()
    total_lines, max_sale_lines = (
        count or 0
        for count in line_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    max_buckets = int(tables.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(
        max(math.ceil(total_lines / bucket_lines), get_parallelism(tables.spark)),
        max_buckets,
    )
    if max_sale_lines > max(bucket_lines, total_lines / buckets):
        log.warning(
            "One sale has %d lines, so the tables are not bucketed.", max_sale_lines
        )
        buckets = None
    map_concurrently(
        tables.spark, partial(_copy_entity_table, tables, folder, buckets), ENTITIES
    )
    return buckets


def _copy_entity_table(
    tables: Tables, folder: str, buckets: int | None, entity: Entity
) -> None:
    if buckets and entity in (SALES, SALE_LINES):
        write_bucketed(tables.entity(entity), folder, entity, buckets)
    else:
        tables.entity(entity).write.parquet(f"{folder}/{entity.table}.parquet")
