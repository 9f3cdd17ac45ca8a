"""Relational operators that stay distributed under data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.session import get_parallelism

RANGE = "value_range"

# Use more range buckets than tasks so that hash partitioning balances the load.
_RANGES_PER_TASK = 4
# Number of rows a task can sort or aggregate in a few hundred megabytes of memory.
TASK_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def compute_once(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a projected column's expression into every downstream filter that references it,
    but never inlines a generator's output.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition so that the next stage uses the whole cluster, regardless of input size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to process `df` in memory: 1 for small inputs, otherwise at least one per core."""
    min_tasks = math.ceil(df.count() / TASK_ROWS)
    return (
        max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else 1
    )


def without_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast.

    Spark estimates broadcast size as a fraction of the on-disk size, but the hash table can be dozens of times larger.
    """
    return df.hint("merge")


def fan_out_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join small inputs that fan out downstream, preserving parallelism whichever side Spark broadcasts."""
    return repartition_for_parallelism(left, *keys).join(
        repartition_for_parallelism(right, *keys), keys
    )


def join_to_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys while still allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle,
    which is not the case for an aggregate that is already partitioned by the join key.
    """
    return df.join(aggregated.hint("rebalance"), keys, how)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Return the top `k` rows with their rank as the first column. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def with_range_buckets(df: DataFrame, column: str) -> DataFrame:
    """Add `RANGE`, which bins a non-null numeric column into ascending buckets of roughly equal row counts."""
    num_buckets = _RANGES_PER_TASK * get_parallelism(df.sparkSession)
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=RANGE).transform(df)


def running_total(
    df: DataFrame,
    order: str,
    name: str,
    *,
    group: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add the cumulative sum of `weight` per group, sorted by `order`. The default weight numbers the rows.

    The input must have a `RANGE` bucket that ascends with `order`. Each bucket of a group is summed
    independently, and only the bucket totals go to a single partition, so groups can be of any size.
    """
    bucket_keys = [*group, RANGE]
    preceding_buckets = (
        Window.partitionBy(*group)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.expr(f"sum({weight}) AS range_total"))
        .select(
            *bucket_keys, F.sum("range_total").over(preceding_buckets).alias("carried")
        )
        .filter("carried IS NOT NULL")
    )
    local_sum_sql = (
        f"sum({weight}) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order})"
    )
    return (
        df.join(bucket_offsets, bucket_keys, "left")
        .withColumn(name, F.expr(f"coalesce(carried, 0) + {local_sum_sql}"))
        .drop("carried", RANGE)
    )


def with_preceding_max(
    df: DataFrame, order: str, columns: Sequence[str], *, group: Sequence[str]
) -> DataFrame:
    """Add `<column>_before`, the maximum over the group's preceding rows, using `RANGE` as in `running_total`."""
    bucket_keys = [*group, RANGE]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*group).orderBy(RANGE).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.expr(order))
        .rowsBetween(*frame_bounds)
    )
    preceding_maxima = (
        df.groupBy(*bucket_keys)
        .agg(*(F.max(name).alias(name) for name in columns))
        .select(
            *bucket_keys,
            *(
                F.max(name).over(preceding_buckets).alias(f"{name}_before")
                for name in columns
            ),
        )
    )
    return df.join(preceding_maxima, bucket_keys).withColumns(
        {
            f"{name}_before": F.greatest(
                f"{name}_before", F.max(name).over(preceding_rows)
            )
            for name in columns
        }
    )
