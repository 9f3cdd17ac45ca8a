"""Descriptive statistics of numeric columns. Nulls are ignored, and results are not rounded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import RANGE, with_range_buckets
from tillworks.scratch import materialize

SALE_MEASURES = (
    "items_count",
    "gross_amount",
    "discount_header",
    "tax",
    "total_amount",
    "sale_hour",
    "sale_month",
    "sale_year",
)
DAILY_MEASURES = (
    "total_sales",
    "total_orders",
    "avg_order_value",
    "total_customers",
    "total_items",
    "sale_year",
    "sale_month",
    "sale_quarter",
)


def describe(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles per column.

    Each column's distinct values are collected in a single task, so this is intended for marts whose
    row count is bounded by their date range.
    """
    quartiles = "percentile(value, array(0.25, 0.5, 0.75)) AS quartiles"
    # An extra all-null row affects no statistic and gives every column a result even if the mart is empty.
    padded = mart.unionByName(
        mart.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
    )
    return _compute_moments(_values(padded, columns), quartiles).selectExpr(
        "column_name",
        "n AS value_count",
        "mean_value",
        "std_dev",
        "min_value",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
        "max_value",
    )


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], *, bounded: bool = False
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max, exact median, skewness and kurtosis per column.

    Columns without values are omitted. Spark's population skewness and kurtosis are corrected for
    sample bias. Set `bounded` if the row count is known to be bounded, to compute the median in the
    same pass.
    """
    values = _values(df, columns).filter("value IS NOT NULL")
    if bounded:
        profile = _compute_moments(values, "median(value) AS median_value")
    else:
        profile = _compute_moments(values).join(_compute_medians(values), "column_name")
    return compute_sample_statistics(profile)


def compute_sample_statistics(moments: DataFrame, *keys: str) -> DataFrame:
    """Convert population skewness and kurtosis to sample estimates, using the count `n`.

    Returns `keys` followed by the output columns of `compute_column_statistics`.
    """
    return moments.selectExpr(
        *keys,
        "column_name",
        "n AS value_count",
        "mean_value",
        "std_dev",
        "min_value",
        "max_value",
        "median_value",
        """CASE WHEN n < 3 THEN NULL
                WHEN min_value = max_value THEN 0
                ELSE skewness * sqrt(n * (n - 1d)) / (n - 2) END AS skew""",
        """CASE WHEN n < 4 THEN NULL
                WHEN min_value = max_value THEN 0
                ELSE ((n + 1) * kurtosis + 6) * (n - 1) / (n - 2) / (n - 3) END AS excess_kurtosis""",
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over rows where both are non-null."""
    if len(columns) < 2:
        raise ValueError("A correlation matrix needs at least two columns.")
    spark = df.sparkSession
    pairs = list(enumerate(combinations_with_replacement(columns, 2)))
    stack_args = ", ".join(f"{pair_id}, {a}, {b}" for pair_id, (a, b) in pairs)
    # `corr` fails on a constant column, so derive the coefficient from covariance and standard deviations.
    coefficient = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations = (
        _cast_to_double(df, columns)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(
                f"if(min(a) < max(a) AND min(b) < max(b), {coefficient}, NULL) AS r"
            ),
        )
    )
    pair_structs = {
        f"struct({pair_id}, '{x}', '{y}')"
        for pair_id, (a, b) in pairs
        for x, y in ((a, b), (b, a))
    }
    all_pairs = spark.sql(
        f"SELECT inline(array({', '.join(sorted(pair_structs))})) AS (pair, column_a, column_b)"
    )
    return all_pairs.join(correlations, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "if(column_a = column_b OR abs(r) > 1, sign(r), r) AS correlation",
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(f"double({name}) AS {name}" for name in columns))


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _cast_to_double(df, columns).unpivot(
        [], list(columns), "column_name", "value"
    )


def _compute_moments(values: DataFrame, *extra_aggregates: str) -> DataFrame:
    aggregates = (
        "count(value) AS n",
        "avg(value) AS mean_value",
        "stddev_samp(value) * int(min(value) < max(value)) AS std_dev",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "skewness(value) AS skewness",
        "kurtosis(value) AS kurtosis",
        *extra_aggregates,
    )
    return values.groupBy("column_name").agg(*map(F.expr, aggregates))


def _compute_medians(values: DataFrame) -> DataFrame:
    """Compute exact medians for columns of any size, ranking only the range buckets that contain them."""
    counts = with_range_buckets(
        materialize(values.groupBy("column_name", "value").count(), "value-counts"),
        "value",
    )
    contains_median = "last_rank >= (n + 1) div 2 AND last_rank - count <= n div 2"
    median_buckets = (
        counts.groupBy("column_name", RANGE)
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY column_name) AS n",
            f"sum(count) OVER (PARTITION BY column_name ORDER BY {RANGE}) AS last_rank",
        )
        .filter(contains_median)
        .selectExpr("column_name", RANGE, "n", "last_rank - count AS below")
    )
    # Safe to broadcast: there are at most two median buckets per column.
    return (
        counts.join(F.broadcast(median_buckets), ["column_name", RANGE])
        .selectExpr(
            "*",
            f"below + sum(count) OVER (PARTITION BY column_name, {RANGE} ORDER BY value) AS last_rank",
        )
        .filter(contains_median)
        .groupBy("column_name")
        .agg(F.avg("value").alias("median_value"))
    )
