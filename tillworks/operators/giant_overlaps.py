"""Compute the contribution of giant baskets to product similarity, using cohort pairs or bitsets.

When giant baskets follow a pattern, there are few cohorts and their overlaps fit in a table. When they
overlap at random, nearly every product is its own cohort. In that case each product gets a bitset with one
bit per giant basket, and its top neighbours are searched in slabs ordered by an upper bound that allows
early termination. A pair is only materialized as a row if it could be in the top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.kernels.bitsets import large_basket_overlap, strongest_in_slab
from tillworks.operators.baskets import PAIR_KEY
from tillworks.operators.giant_baskets import GiantBaskets
from tillworks.operators.relational import repartition_for_parallelism, top_k_per_group
from tillworks.scratch import materialize

MAX_BITSET_GIANTS = 2_048
SLAB_PRODUCTS = 4_096

# Always enumerate cohort pairs if they produce at most this many rows per giant basket line.
_ROWS_PER_LINE = 20
# Processing one row costs about as much as this many multiplications in a matrix product.
_MULTIPLICATIONS_PER_ROW = 2_000
_RIVALS = "cohort bigint, other_id bigint, weight bigint, pull double"


def choose_overlap_strategy(giants: GiantBaskets) -> CohortOverlaps | BitsetOverlaps:
    """Return the strategy with the lower estimated cost. Both produce the same model."""
    basket_sizes = giants.items.join(giants.cohorts, "product_id").groupBy("sale_id")
    basket_sizes = basket_sizes.agg(
        F.expr("count(*) AS lines"), F.expr("pow(count(DISTINCT cohort), 2) AS pairs")
    )
    num_baskets, num_lines, pairs = basket_sizes.selectExpr(
        "count(*)", "sum(lines)", "sum(pairs)"
    ).first()
    if num_baskets > MAX_BITSET_GIANTS or pairs <= _ROWS_PER_LINE * num_lines:
        return CohortOverlaps(giants)
    multiplications = (
        giants.cohorts.select("cohort").distinct().count() ** 2 * num_baskets
    )
    return (
        BitsetOverlaps(giants)
        if multiplications < _MULTIPLICATIONS_PER_ROW * pairs
        else CohortOverlaps(giants)
    )


@dataclass(frozen=True)
class CohortOverlaps:
    giants: GiantBaskets

    def beside(self, pairs: DataFrame) -> DataFrame:
        """Add the count (`giants`) and `weight` of each pair's shared giant baskets. Either may be null if none."""
        for product_col, cohort_col in zip(PAIR_KEY, ("cohort", "other_cohort")):
            pairs = pairs.join(
                self.giants.cohorts.drop("giants").toDF(product_col, cohort_col),
                product_col,
                "left",
            )
        return pairs.join(self.giants.overlaps, ["cohort", "other_cohort"], "left")

    def rivals(self, candidates: DataFrame, k: int, margin: float) -> DataFrame:
        """Return, per `cohort`, at least the `candidates` whose score (`pull`) is within `margin` of the top `k`."""
        overlaps = self.giants.overlaps.join(candidates, "other_cohort")
        return overlaps.withColumn(
            "pull", F.expr("if(weight = 0, 0, double(weight) / sqrt(support))")
        )


class BitsetOverlaps:
    """Alternative to `CohortOverlaps` for up to `MAX_BITSET_GIANTS` baskets, whose weights are sent to every task."""

    def __init__(self, giants: GiantBaskets) -> None:
        baskets = giants.weights.selectExpr(
            "sale_id", "bigint(weight) AS weight"
        ).toArrow()
        self._words = math.ceil(len(baskets) / 64)
        self._weights = np.pad(
            baskets["weight"].to_numpy(), (0, 64 * self._words - len(baskets))
        )
        bit_indices = pa.table(
            {
                "sale_id": baskets["sale_id"],
                "number": np.arange(len(baskets), dtype=np.int32),
            }
        )
        word_exprs = (
            f"bit_or(if(number div 64 = {word}, shiftleft(1L, number % 64), 0))"
            for word in range(self._words)
        )
        indexed_items = giants.items.join(
            F.broadcast(giants.items.sparkSession.createDataFrame(bit_indices)),
            "sale_id",
        )
        bitsets = indexed_items.groupBy("product_id").agg(
            F.expr(f"array({', '.join(word_exprs)}) AS bits")
        )
        self._products = materialize(
            bitsets.join(giants.cohorts, "product_id").drop("giants"), "bitsets"
        )

    def beside(self, pairs: DataFrame) -> DataFrame:
        for product_col in PAIR_KEY:
            pairs = pairs.join(
                self._products.drop("cohort").toDF(product_col, f"{product_col}_bits"),
                product_col,
                "left",
            )
        return self._with_shared(
            pairs, *(f"{product_col}_bits" for product_col in PAIR_KEY)
        )

    def rivals(self, candidates: DataFrame, k: int, margin: float) -> DataFrame:
        """Find each cohort's top candidates, pruning slabs by an upper bound on the score (`pull`).

        The bound holds because a cohort can share at most all of a product's giant baskets. Every cohort
        searches the slab with the highest bounds first, then only the slabs that could still affect its result.
        """
        with_bits = candidates.join(
            self._products.selectExpr("product_id AS other_id", "bits"), "other_id"
        )
        bounded = self._with_shared(with_bits, "bits", "bits").withColumn(
            "support", F.expr("greatest(support, 1e-300)")
        )
        bounded = materialize(
            bounded.withColumn("bound", F.expr("weight / sqrt(support)")), "bounds"
        )
        num_slabs = max(math.ceil(bounded.count() / SLAB_PRODUCTS), 1)
        partitioned = bounded.repartitionByRange(num_slabs, F.desc("bound"), "other_id")
        slabs = materialize(
            partitioned.withColumn("slab", F.spark_partition_id()), "slabs"
        )
        queries = slabs.selectExpr(
            "other_cohort AS cohort",
            "bits",
            f"pmod(other_cohort, {num_slabs}) AS block",
        ).distinct()

        search = partial(
            self._search, slabs, partial(strongest_in_slab, self._weights, k, margin)
        )
        first_pass = materialize(
            search(queries.selectExpr("*", "0 AS slab", "0D AS floor")), "rivals"
        )
        ranked = top_k_per_group(first_pass, ["cohort"], k, [F.desc("pull")], "place")
        thresholds = ranked.filter(F.col("place") == k).select(
            "cohort", (F.col("pull") - margin).alias("floor")
        )
        slab_bounds = (
            slabs.filter("slab > 0").groupBy("slab").agg(F.max("bound").alias("bound"))
        )
        remaining_queries = (
            queries.join(thresholds, "cohort", "left")
            .fillna({"floor": 0})
            .withColumn(
                "tops",
                slab_bounds.select(F.collect_list(F.struct("slab", "bound"))).scalar(),
            )
            .selectExpr(
                "* EXCEPT (tops)",
                "explode(filter(tops, top -> top.bound >= floor).slab) AS slab",
            )
        )
        return first_pass.union(search(remaining_queries))

    def _with_shared(self, df: DataFrame, *bitset_cols: str) -> DataFrame:
        weights = self._weights

        @F.arrow_udf("giants bigint, weight bigint")
        def compute_overlap(bits: pa.Array, other_bits: pa.Array) -> pa.Array:
            return large_basket_overlap(weights, bits, other_bits)

        bitsets = (
            F.expr(f"coalesce({name}, array_repeat(0L, {self._words}))")
            for name in bitset_cols
        )
        return df.withColumn(
            "shared", compute_overlap.asNondeterministic()(*bitsets)
        ).select(*df.columns, "shared.*")

    @staticmethod
    def _search(slabs: DataFrame, kernel: partial, queries: DataFrame) -> DataFrame:
        query_keys = ["block", "slab"]
        slab_keys = ["for_block", "of_slab"]
        queries = materialize(queries, "visits")
        tiles = queries.select(*query_keys).distinct().toDF(*slab_keys)
        products = slabs.selectExpr(
            "slab AS of_slab", "other_id", "support", "bits AS other_bits"
        )
        candidates = products.join(tiles, "of_slab")
        query_groups = repartition_for_parallelism(queries, *query_keys).groupBy(
            *query_keys
        )
        candidate_groups = repartition_for_parallelism(candidates, *slab_keys).groupBy(
            *slab_keys
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            lambda query_block, slab: kernel(query_block, slab), _RIVALS
        )
