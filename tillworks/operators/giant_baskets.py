"""Count co-occurrences in baskets that contain much of the catalogue, without enumerating their pairs.

A stock transfer recorded as one sale can contain a million products, or half a trillion pairs. Jobs
that need only some pairs handle these giant baskets separately, however many there are. Products that
occur in exactly the same giant baskets form a cohort, and the contribution of those baskets to a
product pair depends only on the two products' cohorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.baskets import (
    PAIR_KEY,
    build_basket_blocks,
    explode_blocks,
    co_purchases,
    symmetrize_pairs,
)
from tillworks.scratch import materialize

# Baskets with more blocks than this are treated as giant baskets.
GIANT_BLOCKS = 2


class GiantBaskets:
    """Materialized basket blocks, split into giant baskets and regular baskets (`others`)."""

    def __init__(self, blocks: DataFrame) -> None:
        self.others = blocks.filter(F.col("blocks") <= GIANT_BLOCKS)
        self._blocks = blocks.filter(F.col("blocks") > GIANT_BLOCKS)
        self.items = explode_blocks(self._blocks, "sale_id")
        self._exist = not self._blocks.isEmpty()

    def __bool__(self) -> bool:
        return self._exist

    @property
    def weights(self) -> DataFrame:
        return self._blocks.select("sale_id", "weight").distinct()

    @cached_property
    def cohorts(self) -> DataFrame:
        """The number of giant baskets containing each product (`giants`) and a hash of their ids (`cohort`)."""
        agg_exprs = F.expr("count(*) AS giants"), F.expr(
            "bit_xor(xxhash64(sale_id)) AS cohort"
        )
        return materialize(self.items.groupBy("product_id").agg(*agg_exprs), "cohorts")

    @cached_property
    def overlaps(self) -> DataFrame:
        """The count (`giants`) and total `weight` of giant baskets shared by each cohort pair, including self-pairs."""
        cohort_items = self.items.join(self.cohorts, "product_id").selectExpr(
            "sale_id", "cohort AS product_id"
        )
        blocks = materialize(
            build_basket_blocks(cohort_items.distinct()).join(self.weights, "sale_id"),
            "cohort-baskets",
        )
        agg_exprs = F.count("*").alias("giants"), F.sum("weight").alias("weight")
        pairs = co_purchases(blocks, "weight").groupBy(*PAIR_KEY).agg(*agg_exprs)
        self_pairs = (
            explode_blocks(blocks, "weight").groupBy("product_id").agg(*agg_exprs)
        )
        all_pairs = symmetrize_pairs(pairs, "cohort", "other_cohort").union(
            self_pairs.select("product_id", "*")
        )
        return materialize(all_pairs, "overlaps")

    def staples(self, min_baskets: int) -> DataFrame:
        """Return one row per giant basket and product, for products in at least `min_baskets` giant baskets."""
        return self.items.join(
            self.cohorts.filter(F.col("giants") >= min_baskets),
            "product_id",
            "left_semi",
        )

    def holding(
        self, itemsets: DataFrame, item_cols: Sequence[str], below: int
    ) -> DataFrame:
        """Count the giant baskets containing each itemset that has an item in fewer than `below` of them.

        Only that rare item's baskets are checked for the remaining items. The count is returned as `giants`.
        """
        rare_items = self.items.join(
            self.cohorts.filter(F.col("giants") < below), "product_id", "left_semi"
        )
        basket_index = materialize(
            rare_items.groupBy("product_id").agg(
                F.collect_list("sale_id").alias("sales")
            ),
            "giant-lists",
        )
        for item_col in item_cols:
            itemsets = itemsets.join(
                basket_index.toDF(item_col, f"{item_col}_giants"), item_col, "left"
            )
        matches = itemsets.select(
            *item_cols,
            F.explode(F.coalesce(*(f"{name}_giants" for name in item_cols))).alias(
                "sale_id"
            ),
        )
        for item_col in item_cols:
            matches = matches.join(
                self.items.toDF("sale_id", item_col), ["sale_id", item_col], "left_semi"
            )
        return matches.groupBy(*item_cols).agg(F.count("*").alias("giants"))
