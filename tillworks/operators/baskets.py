"""Build baskets as product sets and count product co-occurrences.

Counting co-purchases visits every product pair in a basket, so a basket is never processed as a single
group. It is split into blocks of a few hundred products, and each pair of blocks forms a tile that can
be processed independently. A typical sale fits in one block, so its pairs are generated without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import fan_out_join
from tillworks.scratch import materialize

BLOCK_SIZE = 512

SALE_KEY = ("sale_id",)
PAIR_KEY = ("product_a", "product_b")

# SQL expressions over blocks: the distinct basket count, and whether a block contributes to any pair.
BASKET_COUNT = "count_if(blocks = 1) + count(DISTINCT if(blocks > 1, sale_id, NULL))"
HAS_PAIRS = "size(products) > 1 OR blocks > 1"


def bought(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-null `product_id`. Quantities and duplicates do not affect basket membership."""
    return lines.filter("product_id IS NOT NULL")


def collect_basket_products(lines: DataFrame) -> DataFrame:
    """Collect `basket_products` for each sale's document, in line order and including duplicates."""
    products = "sort_array(collect_list(struct(line_n, product_id))).product_id"
    return (
        bought(lines).groupBy("sale_id").agg(F.expr(f"{products} AS basket_products"))
    )


def long_baskets(lines: DataFrame, basket: Sequence[str], max_lines: int) -> DataFrame:
    """Return the keys of all baskets with more than `max_lines` lines. May include false positives."""
    if "line_n" in lines.columns and "sale_id" in basket:
        # Line numbers are unique within a sale, so a filter can use scan statistics and avoid shuffling all lines.
        return (
            lines.filter(f"line_n NOT BETWEEN 1 AND {max_lines}")
            .select(*basket)
            .distinct()
        )
    return lines.groupBy(*basket).count().filter(f"count > {max_lines}").drop("count")


def build_basket_blocks(
    lines: DataFrame, basket: Sequence[str] = SALE_KEY, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Split each basket's distinct products into sorted `products` arrays of up to roughly `block_size`.

    Adds the zero-based `block` index and the basket's total number of `blocks`.
    """
    basket = list(basket)
    items = bought(lines).select(*basket, "product_id")
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    large_baskets = long_baskets(lines, basket, block_size)
    if large_baskets.isEmpty():
        return (
            items.groupBy(*basket)
            .agg(products)
            .selectExpr("*", "0 AS block", "1 AS blocks")
        )
    block_counts = (
        items.join(materialize(large_baskets, "long-baskets"), basket, "left_semi")
        .groupBy(*basket)
        .agg(F.expr(f"int(ceil(count(DISTINCT product_id) / {block_size})) AS blocks"))
    )
    return (
        items.join(materialize(block_counts, "basket-cuts"), basket, "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.expr("int(pmod(xxhash64(product_id), blocks))"))
        .groupBy(*basket, "block", "blocks")
        .agg(products)
    )


def explode_blocks(blocks: DataFrame, *carried: str) -> DataFrame:
    """Explode blocks to one row per basket and product, passing through the `carried` columns."""
    return blocks.selectExpr(*carried, "explode(products) AS product_id")


def co_purchases(
    blocks: DataFrame, *carried: str, basket: Sequence[str] = SALE_KEY
) -> DataFrame:
    """Return one row per basket and product pair, with `product_a` < `product_b`.

    Rows are generated lazily, so downstream partial aggregation combines them before any shuffle.
    `blocks` is read more than once and should be materialized.
    """
    intra_block = blocks.selectExpr(
        *carried, "products", "posexplode(products) AS (place, product_a)"
    )
    intra_block = intra_block.selectExpr(
        *carried,
        "product_a",
        "explode(slice(products, place + 2, size(products))) AS product_b",
    )
    return intra_block.unionByName(
        explode_tile_pairs(_build_tiles(blocks, basket), *carried)
    )


def explode_tile_pairs(tiles: DataFrame, *carried: str) -> DataFrame:
    """Return the Cartesian product of each tile's `products` and `other_products`."""
    return (
        tiles.selectExpr(*carried, "other_products", "explode(products) AS one")
        .selectExpr(*carried, "one", "explode(other_products) AS other")
        .selectExpr(
            *carried,
            "least(one, other) AS product_a",
            "greatest(one, other) AS product_b",
        )
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each (`product_a`, `product_b`) pair in both directions, as `left_col` and `right_col`."""
    value_cols = [name for name in pairs.columns if name not in PAIR_KEY]
    stack_expr = f"stack(2, product_a, product_b, product_b, product_a) AS ({left_col}, {right_col})"
    return pairs.selectExpr(stack_expr, *value_cols)


def basket_counts(
    lines: DataFrame, block_size: int = BLOCK_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Count the `baskets` containing each product pair. A self-pair holds the product's own count.

    Counts are also grouped by any sale-level columns in `by`.
    """
    basket = ["sale_id", "kind"]
    blocks = materialize(
        build_basket_blocks(lines.withColumn("kind", _kind(by)), basket, block_size),
        "baskets",
    )
    return _sum_baskets(
        _pairs_and_singles(blocks.withColumn("sign", F.lit(1)), basket), by
    )


def basket_count_changes(
    signed_lines: DataFrame, block_size: int = BLOCK_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute deltas to `basket_counts` from the old (`sign` -1) and new (`sign` +1) lines of changed sales.

    Only pairs involving an added or removed product are generated, so a late-arriving line for a
    large sale costs one pass over that sale instead of a full recount.
    """
    sale_key = ["sale_id", "kind"]
    basket = [*sale_key, "sign"]
    deltas = bought(signed_lines).groupBy(
        "sale_id", _kind(by).alias("kind"), "product_id"
    )
    deltas = deltas.agg(F.expr("int(sign(min(sign) + max(sign))) AS sign"))
    blocks = materialize(
        build_basket_blocks(materialize(deltas, "moves"), basket, block_size), "baskets"
    )
    changed = blocks.filter("sign != 0")
    unchanged = blocks.filter("sign = 0").selectExpr(
        *sale_key,
        "blocks AS other_blocks",
        "block AS other_block",
        "products AS other_products",
    )
    replicated = changed.join(
        unchanged.select(*sale_key, "other_blocks").distinct(), sale_key
    ).selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_block")
    tiles = fan_out_join(replicated, unchanged, [*sale_key, "other_block"])
    pair_deltas = _pairs_and_singles(changed, basket).unionByName(
        explode_tile_pairs(tiles, "sign", "kind")
    )
    return _sum_baskets(pair_deltas, by)


def _kind(by: Sequence[str]) -> Column:
    """Combine the `by` columns into a single null-safe key."""
    return F.struct(*by) if by else F.lit(0)


def _pairs_and_singles(blocks: DataFrame, basket: Sequence[str]) -> DataFrame:
    self_pairs = explode_blocks(blocks, "sign", "kind").selectExpr(
        "sign", "kind", "product_id AS product_a", "product_id AS product_b"
    )
    return co_purchases(blocks, "sign", "kind", basket=basket).unionByName(self_pairs)


def _sum_baskets(signed_pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    flattened = signed_pairs.select(*PAIR_KEY, *(f"kind.{name}" for name in by), "sign")
    return flattened.groupBy(*PAIR_KEY, *by).agg(F.sum("sign").alias("baskets"))


def _build_tiles(blocks: DataFrame, basket: Sequence[str]) -> DataFrame:
    """Join each block of a multi-block basket to every later block, whose products become `other_products`."""
    tile_key = [*basket, "block", "other_block"]
    multi_block = blocks.filter("blocks > 1")
    left = multi_block.filter("block < blocks - 1").selectExpr(
        "*", "explode(sequence(block + 1, blocks - 1)) AS other_block"
    )
    right = multi_block.filter("block > 0").selectExpr(
        *basket,
        "block AS other_block",
        "products AS other_products",
        "explode(sequence(0, block - 1)) AS block",
    )
    return fan_out_join(left, right, tile_key)
