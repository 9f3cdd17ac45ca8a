"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Each application creates its own subdirectory, which is deleted when the application exits. A local
session with no checkpoint directory falls back to its warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError
from tillworks.filesystem import Folder

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_enclosing_folder.get() or _get_scratch_root(spark)}/{_generate_unique_name(prefix)}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they don't accumulate in a streaming job."""
    parent = _get_scratch_root(spark)
    name = _generate_unique_name("batch")
    token = _enclosing_folder.set(f"{parent}/{name}")
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        Folder(spark, parent).remove(name)


def materialize(df: DataFrame, prefix: str, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the files survive executor loss and give the optimizer accurate size statistics,
    so Spark broadcasts the result only when it is small.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
    return _get_scratch_root_under(spark, shared_dir)


@lru_cache(maxsize=16)
def _get_scratch_root_under(spark: SparkSession, shared: str) -> str:
    name = _generate_unique_name("tillworks")
    Folder(spark, shared).create_temporary(name)
    return f"{shared}/{name}"
