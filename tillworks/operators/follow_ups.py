"""Next-purchase analysis: what customers buy in their next sale after buying a product.

The data can be heavily skewed: a walk-in account may have a third of all sales, and one basket may contain
much of the catalogue. Customer histories are therefore bucketed by time range, and consecutive baskets are
joined as pairs of blocks (tiles) that can be processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.calendar import ntz_to_unix_micros
from tillworks.operators.baskets import BLOCK_SIZE, build_basket_blocks, explode_blocks
from tillworks.operators.relational import (
    with_preceding_max,
    fan_out_join,
    top_k_per_group,
    with_range_buckets,
)
from tillworks.scratch import materialize

MIN_TRANSITIONS = 5
TOP_NEXT_PURCHASES = 5


def next_purchases(
    lines: DataFrame,
    sales: DataFrame,
    min_count: int = MIN_TRANSITIONS,
    k: int = TOP_NEXT_PURCHASES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the `k` most frequent next purchases for each product that starts at least `min_count` transitions.

    A transition is a pair of consecutive baskets for one customer, ordered by time and then sale id. Sales
    without a customer, timestamp or product are skipped. `probability` is the fraction of the product's
    transitions that lead to `next_id`, and `lift` divides it by the same fraction over all transitions.
    Ties are broken by lowest id.
    """
    headers = sales.select(
        "sale_id", "customer_id", ntz_to_unix_micros("sale_datetime").alias("time")
    ).dropna()
    blocks = materialize(
        build_basket_blocks(lines, block_size=block_size).join(headers, "sale_id"),
        "baskets",
    )
    transitions = materialize(_build_transitions(blocks), "transitions")
    block_products = blocks.select("sale_id", "block", "products")
    from_blocks = transitions.join(block_products, "sale_id")
    to_blocks = transitions.join(
        block_products.toDF("next_sale_id", "next_block", "next_products"),
        "next_sale_id",
    )

    from_counts = (
        explode_blocks(from_blocks)
        .groupBy("product_id")
        .agg(F.count("*").alias("from_count"))
    )
    from_counts = materialize(
        from_counts.filter(F.col("from_count") >= min_count), "starts"
    )
    to_counts = (
        to_blocks.select(F.explode("next_products").alias("next_id"))
        .groupBy("next_id")
        .count()
    )
    tiles = fan_out_join(
        from_blocks.selectExpr(
            "sale_id",
            "block",
            "products",
            "explode(sequence(0, next_blocks - 1)) AS next_block",
        ),
        to_blocks.selectExpr(
            "sale_id",
            "next_block",
            "next_products",
            "explode(sequence(0, blocks - 1)) AS block",
        ),
        ["sale_id", "block", "next_block"],
    )
    pair_counts = (
        explode_blocks(tiles, "next_products")
        .join(from_counts, "product_id")
        .select("product_id", "from_count", F.explode("next_products").alias("next_id"))
        .groupBy("product_id", "from_count", "next_id")
        .agg(F.count("*").alias("pair_count"))
    )
    top_pairs = top_k_per_group(
        pair_counts,
        ["product_id"],
        k,
        [F.desc("pair_count"), F.asc("next_id")],
        "ranking",
    )
    return top_pairs.join(to_counts.hint("rebalance"), "next_id").selectExpr(
        "product_id",
        "ranking",
        "next_id",
        "pair_count",
        "from_count",
        "pair_count / from_count AS probability",
        f"pair_count / from_count / (count / {max(transitions.count(), 1)}L) AS lift",
    )


def _build_transitions(blocks: DataFrame) -> DataFrame:
    """Pair each `sale_id` with the same customer's `next_sale_id`, including both sales' block counts."""
    baskets = blocks.selectExpr(
        "customer_id", "time", "struct(time, sale_id, blocks) AS basket"
    )
    ordered = with_preceding_max(
        with_range_buckets(baskets, "time").distinct(),
        "basket",
        ["basket"],
        group=["customer_id"],
    )
    return ordered.filter("basket_before IS NOT NULL").selectExpr(
        "basket_before.sale_id",
        "basket_before.blocks",
        "basket.sale_id AS next_sale_id",
        "basket.blocks AS next_blocks",
    )
