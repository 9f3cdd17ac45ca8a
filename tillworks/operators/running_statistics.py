"""Incremental column statistics, backed by state that supports exact additions and retractions.

Each measure is stored as an integer (amounts in cents) at an offset, `place`, within a `cell`: a histogram
bin of 4,096 values. Each cell stores the power sums of its offsets. The sums are integers, so retracting even
a very large amount leaves no rounding error. They are used to compute the moments and to locate the cells
containing the minimum, median and maximum. Per-value counts are read only for those cells.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.filters import with_sale_calendar
from tillworks.operators.statistics import SALE_MEASURES, compute_sample_statistics
from tillworks.operators.upsert import summed
from tillworks.schemas import MONEY, SALES
from tillworks.scratch import materialize

_CELL_BITS = 12
_MEASURE_BITS = (len(SALE_MEASURES) - 1).bit_length()
_POWERS = range(5)
_MEASURE_SCALES = [
    100 if SALES.columns.get(name) == MONEY else 1 for name in SALE_MEASURES
]

# `cell` packs the bin index into the high bits and the measure index into the low bits.
VALUE_KEYS = ("cell", "store_id", "place")
VALUE_COUNTS_SCHEMA = {
    "cell": "bigint",
    "store_id": "string",
    "place": "bigint",
    "count": "bigint",
}
CELL_KEYS = ("cell", "store_id")
CELL_SUMS_SCHEMA = {"cell": "bigint", "store_id": "string"} | {
    f"s{power}": "decimal(38,0)" for power in _POWERS
}


def value_counts(signed_sales: DataFrame) -> DataFrame:
    """Compute count deltas (`VALUE_COUNTS_SCHEMA`) from sales whose `sign` is +1 to add or -1 to retract."""
    scaled_sql = ", ".join(
        f"bigint({name} * {scale})"
        for name, scale in zip(SALE_MEASURES, _MEASURE_SCALES)
    )
    values = with_sale_calendar(signed_sales).selectExpr(
        "*", f"posexplode(array({scaled_sql})) AS (measure, value)"
    )
    binned = values.filter("value IS NOT NULL").selectExpr(
        f"shiftleft(shiftright(value, {_CELL_BITS}), {_MEASURE_BITS}) + measure AS cell",
        "store_id",
        f"value & {(1 << _CELL_BITS) - 1} AS place",
        "bigint(sign) AS count",
    )
    return summed(binned, VALUE_KEYS)


def compute_cell_power_sums(counts: DataFrame) -> DataFrame:
    """Compute power sum deltas (`CELL_SUMS_SCHEMA`) from value counts with one row per key.

    Power sums over a cell's distinct offsets fit in 64 bits. Offsets with the same count are therefore
    aggregated first, so only those partial sums need the much slower wide decimal arithmetic.
    """
    power_sums = (
        F.expr(f"sum({_power_sql('place', power)}) AS s{power}") for power in _POWERS
    )
    weighted_sums = (
        f"cast(count AS decimal(38,0)) * s{power} AS s{power}" for power in _POWERS
    )
    return (
        counts.groupBy(*CELL_KEYS, "count")
        .agg(*power_sums)
        .selectExpr(*CELL_KEYS, *weighted_sums)
    )


def profile(
    cell_sums: DataFrame, load_counts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the `statistics.compute_column_statistics` metrics per non-null `store_id`; null means all sales.

    `load_counts` returns the value counts (`VALUE_COUNTS_SCHEMA`) for the given cells.
    """
    ranked = materialize(_add_cumulative_counts(cell_sums), "cells")
    target_ranks = "array(1, (n + 1) div 2, n div 2 + 1, n)"
    target_cells = ranked.filter(
        f"exists({target_ranks}, rank -> below < rank AND rank <= below + s0)"
    )
    moments = _compute_central_moments(ranked)
    order_stats = _compute_order_statistics(target_cells, load_counts(target_cells))
    scaled_cols = ("mean_value", "std_dev", "min_value", "max_value", "median_value")
    stats = (
        moments.join(order_stats, ["selection", "measure"])
        .withColumns(
            {
                name: F.col(name) / F.get(F.lit(_MEASURE_SCALES), "measure")
                for name in scaled_cols
            }
        )
        .withColumn("column_name", F.get(F.lit(list(SALE_MEASURES)), "measure"))
    )
    return compute_sample_statistics(stats, "selection.store_id")


def _add_cumulative_counts(cell_sums: DataFrame) -> DataFrame:
    """Aggregate cells per `selection`, adding the count in preceding cells (`below`) and overall `n` and `total`."""
    exploded = cell_sums.withColumn(
        "store_id", F.expr("explode(array_distinct(array(NULL, store_id)))")
    )
    partition_clause = "PARTITION BY selection, measure"
    return (
        summed(exploded, CELL_KEYS)
        .selectExpr(
            "* EXCEPT (store_id)",
            "struct(store_id) AS selection",
            f"int(cell & {(1 << _MEASURE_BITS) - 1}) AS measure",
            f"shiftleft(shiftright(cell, {_MEASURE_BITS}), {_CELL_BITS}) AS base",
        )
        .selectExpr(
            "*",
            f"bigint(sum(s0) OVER ({partition_clause})) AS n",
            f"sum(s0 * base + s1) OVER ({partition_clause}) AS total",
            f"bigint(sum(s0) OVER ({partition_clause} ORDER BY cell) - s0) AS below",
        )
    )


def _compute_central_moments(ranked: DataFrame) -> DataFrame:
    """Compute moments, centring the power sums on the mean in three steps to avoid catastrophic cancellation.

    The first shift, to the cell's integer mean, is exact. The second is to the integer nearest the overall mean.
    """
    rounded_mean = "(2 * total + if(total < 0, -n, n)) div (2 * n)"
    centred = _shift_power_sums(
        ranked.withColumn("centre", F.expr("s1 div s0")), "-centre"
    )
    recentred = _shift_power_sums(
        centred.withColumn(
            "gap",
            F.expr(f"double(cast(base + centre AS decimal(20)) - {rounded_mean})"),
        ),
        "gap",
    )
    power_sums = recentred.groupBy("selection", "measure", "n", "total").agg(
        *(F.expr(f"double(sum(s{power})) AS s{power}") for power in _POWERS)
    )
    return _shift_power_sums(
        power_sums.withColumn("rest", F.expr("s1 / n")), "-rest"
    ).selectExpr(
        "selection",
        "measure",
        "n",
        "double(total) / n AS mean_value",
        "sqrt(try_divide(s2, n - 1)) AS std_dev",
        "try_divide(s3 / n, pow(s2 / n, 1.5)) AS skewness",
        "try_divide(s4 / n, pow(s2 / n, 2)) - 3 AS kurtosis",
    )


def _shift_power_sums(power_sums: DataFrame, shift: str) -> DataFrame:
    """Convert power sums of x to power sums of x + shift using the binomial theorem."""
    expansions = {
        f"s{power}": " + ".join(
            f"s{k} * ({comb(power, k)} * {_power_sql(shift, power - k)})"
            for k in range(power + 1)
        )
        for power in _POWERS
    }
    return power_sums.withColumns(
        {name: F.expr(expansion) for name, expansion in expansions.items()}
    )


def _power_sql(value: str, exponent: int) -> str:
    return " * ".join([f"({value})"] * exponent) or "1"


def _compute_order_statistics(target_cells: DataFrame, counts: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most four target cells per selection and measure.
    matched = counts.join(F.broadcast(target_cells), "cell").filter(
        "selection.store_id IS NULL OR selection.store_id = store_id"
    )
    grouped = matched.groupBy(
        "selection", "measure", "n", "below", F.expr("base + place AS value")
    )
    last_rank = "below + sum(count) OVER (PARTITION BY selection, measure, below ORDER BY value) AS last_rank"
    covers_median_rank = "last_rank >= (n + 1) div 2 AND last_rank - count <= n div 2"
    return (
        grouped.agg(F.sum("count").alias("count"))
        .selectExpr("*", last_rank)
        .groupBy("selection", "measure")
        .agg(
            F.expr("double(min(value)) AS min_value"),
            F.expr("double(max(value)) AS max_value"),
            F.expr(f"avg(value) FILTER (WHERE {covers_median_rank}) AS median_value"),
        )
    )
