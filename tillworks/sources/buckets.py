"""Bucketed, sorted tables that Spark can join and aggregate on their leading key without a shuffle.

Spark stores bucketing metadata in its catalog. The bucket count is also encoded in the directory name,
so any session can re-register the table, with or without a persistent metastore.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError
from tillworks.filesystem import Folder
from tillworks.schemas import Entity, to_ddl


def write_bucketed(
    df: DataFrame, base_dir: str, entity: Entity, num_buckets: int
) -> None:
    """Write the entity's rows to a new table under `base_dir`, with one sorted file per bucket."""
    spark, key = df.sparkSession, entity.keys[0]
    location = _location(spark, base_dir, entity, num_buckets)
    if location.exists():
        raise JobError(f"{location.path} exists already.")
    writer = (
        df.select(*entity.stored_columns)
        .repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
    )
    writer.sortBy(*entity.keys).saveAsTable(
        _get_catalog_table_name(location), format="parquet", path=location.uri()
    )


def find_bucket_count(entity: Entity, names: Iterable[str]) -> int | None:
    """Parse the entity's bucket count from a directory listing, or return None if it has no bucketed table."""
    matches = (re.fullmatch(rf"{entity.table}\.(\d+)-buckets", name) for name in names)
    return next((int(match[1]) for match in matches if match), None)


def read_bucketed(
    spark: SparkSession, base_dir: str, entity: Entity, num_buckets: int
) -> DataFrame:
    location = _location(spark, base_dir, entity, num_buckets)
    table_name = _get_catalog_table_name(location)
    escaped_uri = re.sub(r"['\\]", r"\\\g<0>", location.uri())
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(entity.stored_columns)}) USING parquet
            CLUSTERED BY ({entity.keys[0]}) SORTED BY ({", ".join(entity.keys)}) INTO {num_buckets} BUCKETS
            LOCATION '{escaped_uri}'"""
    )
    return spark.table(table_name)


def _location(
    spark: SparkSession, base_dir: str, entity: Entity, num_buckets: int
) -> Folder:
    return Folder(spark, f"{base_dir}/{entity.table}.{num_buckets}-buckets")


def _get_catalog_table_name(location: Folder) -> str:
    return f"tillworks_{hashlib.sha256(location.uri().encode()).hexdigest()[:32]}"
