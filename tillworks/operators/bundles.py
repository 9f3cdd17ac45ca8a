"""Frequent itemset mining for products that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.baskets import (
    BASKET_COUNT,
    BLOCK_SIZE,
    HAS_PAIRS,
    PAIR_KEY,
    build_basket_blocks,
    explode_blocks,
    co_purchases,
)
from tillworks.operators.giant_baskets import GiantBaskets
from tillworks.operators.relational import union_all
from tillworks.scratch import materialize
from tillworks.session import run_concurrently

MIN_BASKETS = 20
MAX_BUNDLE_SIZE = 4


def find_frequent_bundles(
    lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    max_size: int = MAX_BUNDLE_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return every itemset of 2 to `max_size` products found in at least `min_baskets` baskets, with its lift.

    Itemsets grow by one product per level, as in Apriori. Within a basket, two frequent itemsets that
    differ only in their last product form a candidate, which avoids enumerating all subsets of a large
    basket. Spark's FP-growth is unsuitable: it has no itemset size limit and mines all of a product's
    baskets in one task.
    """
    all_blocks = materialize(
        build_basket_blocks(lines, block_size=block_size), "baskets"
    )
    counts = (
        explode_blocks(all_blocks)
        .groupBy("product_id")
        .agg(F.count("*").alias("own_baskets"))
    )
    frequent_items, giant_baskets, total_baskets = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            counts.filter(F.col("own_baskets") >= min_baskets), "frequent-products"
        ),
        lambda: GiantBaskets(all_blocks),
        lambda: all_blocks.selectExpr(BASKET_COUNT).first()[0],
    )
    items = explode_blocks(giant_baskets.others, "sale_id")
    if giant_baskets:
        # Giant baskets alone can make an itemset frequent only if each product is in at least `min_baskets` of them.
        # Any other frequent itemset also occurs in a regular basket, and its giant basket count is added below.
        items = items.unionByName(giant_baskets.staples(min_baskets))
    occurrences = items.join(frequent_items, "product_id", "left_semi")
    levels = []
    prefix: list[str] = []
    for size in range(2, max_size + 1):
        basket = ["sale_id", *prefix]
        item_cols = [*prefix, *PAIR_KEY]
        blocks = build_basket_blocks(occurrences, basket, block_size).filter(HAS_PAIRS)
        candidates = co_purchases(
            materialize(blocks, "extensions"), *basket, basket=basket
        )
        support = candidates.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
        if giant_baskets:
            support = support.join(
                giant_baskets.holding(support, item_cols, below=min_baskets),
                item_cols,
                "left",
            )
            support = support.selectExpr(
                *item_cols, "baskets + coalesce(giants, 0) AS baskets"
            )
        frequent_itemsets = materialize(
            support.filter(f"baskets >= {min_baskets}"), "bundles"
        )
        levels.append(
            frequent_itemsets.select(F.array(*item_cols).alias("products"), "baskets")
        )
        prefix = [*prefix, f"member_{size - 1}"]
        occurrences = candidates.join(
            frequent_itemsets, item_cols, "left_semi"
        ).withColumnsRenamed({"product_a": prefix[-1], "product_b": "product_id"})
    return _with_lift(union_all(levels), frequent_items, total_baskets)


def _with_lift(
    bundles: DataFrame, frequent_items: DataFrame, total_baskets: int
) -> DataFrame:
    expected_support = F.product(F.col("own_baskets") / total_baskets)
    return (
        bundles.selectExpr("*", "explode(products) AS product_id")
        .join(frequent_items, "product_id")
        .groupBy("products", F.size("products").alias("bundle_size"), "baskets")
        .agg((F.col("baskets") / total_baskets / expected_support).alias("lift"))
    )
