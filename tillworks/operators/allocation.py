"""Allocate sale header amounts to line items, to the cent, using the largest remainder method.

All arithmetic uses integer cents, so a sale's shares sum to its header amount regardless of magnitude or sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.baskets import SALE_KEY, long_baskets
from tillworks.operators.relational import (
    RANGE,
    join_to_aggregate,
    running_total,
    estimate_num_tasks,
)
from tillworks.scratch import materialize
from tillworks.session import get_parallelism

SHARE_COLUMNS = {
    "discount_share": "discount_header",
    "tax_share": "tax",
    "total_share": "total_amount",
}
# Sales with more lines than this are ranked with a distributed sort.
LARGE_SALE_LINES = 100_000

_LINE_COLUMNS = ("sale_id", "line_n", "product_id")
_WEIGHT_SUM = "sum(cast(weight AS decimal(19)))"


def allocate_totals(
    sales: DataFrame,
    lines: DataFrame,
    large_sale_lines: int = LARGE_SALE_LINES,
    *,
    bucketed: bool = False,
) -> DataFrame:
    """Allocate header amounts to lines as `SHARE_COLUMNS`, in proportion to the signed `net_amount`.

    Each line first gets its exact share rounded down. Leftover cents go to the lines with the largest
    remainders, with ties broken by lowest `line_n`. A null net amount has zero weight, and if the weights sum
    to 0, all lines are weighted equally. A null header amount produces null shares. A header without lines
    keeps its amounts in a row with null line columns, and lines without a header are dropped.

    The partition count is estimated from the size of `lines`, unless the tables are `bucketed` by sale.
    """
    amounts = sales.selectExpr(
        "sale_id",
        *(
            f"bigint(100 * {amount}) AS {share}"
            for share, amount in SHARE_COLUMNS.items()
        ),
    )
    weights = lines.selectExpr(*_LINE_COLUMNS, "bigint(100 * net_amount) AS weight")
    large_ids = long_baskets(lines, SALE_KEY, large_sale_lines)
    num_tasks = 1 if bucketed else estimate_num_tasks(lines)
    if large_ids.isEmpty():
        return _allocate_regular_sales(amounts, weights, num_tasks)
    large_ids = materialize(large_ids, "long-sales")
    regular = _allocate_regular_sales(
        *(df.join(large_ids, "sale_id", "left_anti") for df in (amounts, weights)),
        num_tasks,
    )
    return regular.unionByName(
        _allocate_large_sales(amounts.join(large_ids, "sale_id", "left_semi"), weights)
    )


def _allocate_regular_sales(
    amounts: DataFrame, weights: DataFrame, num_tasks: int
) -> DataFrame:
    """Allocate with window functions. The join and all windows share one shuffle on `sale_id`."""
    if num_tasks > 1:
        # Spark would size partitions from the narrow shuffled rows, but each window sorts much wider rows.
        amounts, weights = (
            df.repartition(num_tasks, "sale_id") for df in (amounts, weights)
        )
    joined = amounts.join(weights, "sale_id", "left").fillna({"weight": 0})
    window = "PARTITION BY sale_id"
    with_totals = joined.selectExpr(
        "*",
        f"{_WEIGHT_SUM} OVER ({window}) AS weights",
        f"count(*) OVER ({window}) AS lines",
    )
    rounded = _with_weight_fractions(with_totals)
    for share in SHARE_COLUMNS:
        rounded = _with_floor_and_remainder(rounded, share)
    cents = {
        share: f"""{share}_floor + int(row_number() OVER ({window} ORDER BY {share}_lost DESC, line_n)
                                       <= {share} - sum({share}_floor) OVER ({window}))"""
        for share in SHARE_COLUMNS
    }
    return rounded.selectExpr(
        *_LINE_COLUMNS,
        *(f"{_cents_to_money(expr)} AS {share}" for share, expr in cents.items()),
    )


def _allocate_large_sales(amounts: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate with aggregations and a distributed sort, unpivoting to one row per line and amount."""
    joined = weights.join(materialize(amounts, "amounts"), "sale_id").fillna(
        {"weight": 0}
    )
    totals = joined.groupBy("sale_id").agg(
        F.expr(f"{_WEIGHT_SUM} AS weights"), F.expr("count(*) AS lines")
    )
    fractions = _with_weight_fractions(join_to_aggregate(joined, totals, "sale_id"))
    rounded = _with_floor_and_remainder(
        fractions.unpivot(
            [*_LINE_COLUMNS, "part", "whole"], list(SHARE_COLUMNS), "kind", "cents"
        ),
        "cents",
    )
    group_cols = ["sale_id", "kind"]
    order = "struct(-cents_lost, line_n)"
    partitioned = rounded.repartitionByRange(
        get_parallelism(joined.sparkSession), *group_cols, F.expr(order)
    )
    partitioned = materialize(
        partitioned.withColumn(RANGE, F.spark_partition_id()), "shares"
    )
    leftover_cents = partitioned.groupBy(*group_cols).agg(
        F.expr("max(cents) - sum(cents_floor) AS spare")
    )
    ranked = join_to_aggregate(
        running_total(partitioned, order, "place", group=group_cols),
        leftover_cents,
        group_cols,
    )
    shares = ranked.groupBy(*_LINE_COLUMNS).pivot("kind", list(SHARE_COLUMNS))
    return shares.agg(
        F.expr(f"max({_cents_to_money('cents_floor + int(place <= spare)')})")
    )


def _with_weight_fractions(df: DataFrame) -> DataFrame:
    """Express each line's weight as a fraction with numerator `part` and positive denominator `whole`."""
    return df.selectExpr(
        "*",
        "cast(CASE WHEN weights > 0 THEN weight WHEN weights < 0 THEN -weight ELSE 1 END AS decimal(19)) AS part",
        "if(weights = 0, lines, abs(weights)) AS whole",
    )


def _with_floor_and_remainder(df: DataFrame, cents_col: str) -> DataFrame:
    """Add the rounded-down share as `<cents_col>_floor` and the division remainder as `<cents_col>_lost`.

    Spark's integer division returns 64 bits, so the integer quotient of `part / whole` is multiplied
    separately to avoid overflow.
    """
    product = f"{cents_col} * (part % whole)"
    floor = f"{cents_col} * cast(part div whole AS decimal(19)) + ({product} - {cents_col}_lost) div whole"
    with_remainder = df.withColumn(
        f"{cents_col}_lost", F.expr(f"pmod({product}, whole)")
    )
    return with_remainder.withColumn(f"{cents_col}_floor", F.expr(floor))


def _cents_to_money(cents: str) -> str:
    return f"cast(({cents}) * 0.01 AS decimal(38,2))"
