"""SparkSession setup for the command-line jobs, and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that take effect only at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site per expression costs more than processing a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # A duplicate JSON key in one entry must not cause the message's entire list to be dropped.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# IN lists up to this length are pushed down to Parquet as individual values, longer ones as a min/max range.
IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

# Settings that affect query plans but never results, and can be changed at runtime.
PLANNER_SETTINGS = {
    # Split skewed join partitions (a hot product or counter account), even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Converting a whole record generates large methods, which the JVM won't JIT-compile above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    IN_FILTER_THRESHOLD_KEY: "256",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. The master and resources come from spark-submit."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply all `REQUIRED_SETTINGS` and any `PLANNER_SETTINGS` that are not already set."""
    for name, value in (PLANNER_SETTINGS | REQUIRED_SETTINGS).items():
        if name in REQUIRED_SETTINGS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so none waits on another's straggler tasks.

    Waits for all actions to finish before raising the first exception.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
