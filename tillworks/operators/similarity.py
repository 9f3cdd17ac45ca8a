"""The item-to-item model: cosine similarity over recency-weighted basket co-occurrence.

See Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms", ACM TOIS 22(1), 2004.

Weights and similarities are kept to nine places and summed as integers, in billionths. Sums are then
exact, so neither partitioning nor a retried task can reorder two close products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.calendar import month_index
from tillworks.functions.measures import total
from tillworks.operators.baskets import (
    BASKET_COUNT,
    BLOCK_SIZE,
    PAIR_KEY,
    build_basket_blocks,
    explode_blocks,
    co_purchases,
    symmetrize_pairs,
)
from tillworks.operators.giant_baskets import GiantBaskets
from tillworks.operators.giant_overlaps import (
    BitsetOverlaps,
    CohortOverlaps,
    choose_overlap_strategy,
)
from tillworks.operators.relational import join_to_aggregate, top_k_per_group
from tillworks.scratch import materialize
from tillworks.session import run_concurrently

BILLION = 10**9

# Similarities this many billionths apart stay apart after smoothing and rounding.
_SAFE_LEAD = 8

NEIGHBORS = {
    "product_id": "bigint",
    "neighbor_id": "bigint",
    "similarity": "double",
    "neighbor_rank": "int",
}
SUPPORT = {"product_id": "bigint", "baskets": "bigint", "support": "double"}


@dataclass(frozen=True)
class TrainingOptions:
    """A half-life of 0 turns recency decay off. `min_support` applies to the weighted count."""

    half_life_months: float = 6
    min_support: float = 5
    neighbors: int = 100


DEFAULT_TRAINING = TrainingOptions()


@dataclass(frozen=True)
class SimilarityModel:
    """Each product's best `neighbors`, and the `support` of every sold product."""

    neighbors: DataFrame
    support: DataFrame


@dataclass(frozen=True)
class TrainingBaskets:
    """Materialized basket blocks with their `sale_datetime`, their count and the newest time."""

    blocks: DataFrame
    count: int
    newest: date | None

    @classmethod
    def of(
        cls, lines: DataFrame, sales: DataFrame | None, block_size: int = BLOCK_SIZE
    ) -> TrainingBaskets:
        """The baskets of the lines. One without a header has no time, and all do without `sales`."""
        blocks = build_basket_blocks(lines, block_size=block_size)
        if sales is None:
            dated = blocks.selectExpr(
                "*", "cast(NULL AS timestamp_ntz) AS sale_datetime"
            )
        else:
            dated = blocks.join(
                sales.select("sale_id", "sale_datetime"), "sale_id", "left"
            )
        return cls.from_blocks(materialize(dated, "baskets"))

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> TrainingBaskets:
        return cls(
            blocks, *blocks.selectExpr(BASKET_COUNT, "max(sale_datetime)").first()
        )

    def months_old(self) -> Column:
        """Calendar months back from the newest basket; null for a basket without a time."""
        if self.newest is None:
            return F.lit(None).cast("int")
        return self.newest.year * 12 + self.newest.month - month_index("sale_datetime")

    def weighted(self, half_life_months: float) -> DataFrame:
        """The blocks with their `weight` in billionths, in a type that holds the sum of all."""
        weight = F.lit(BILLION)
        if half_life_months > 0:
            decayed = to_fixed_point(F.pow(0.5, self.months_old() / half_life_months))
            weight = F.coalesce(decayed, weight)
        sql_type = "bigint" if self.count * BILLION < 2**63 else "decimal(18,0)"
        return self.blocks.withColumn("weight", weight.cast(sql_type))


def to_fixed_point(value: Column) -> Column:
    """A non-negative number rounded half-up to nine places, as an integer."""
    return F.floor(value * float(BILLION) + 0.5)


def from_fixed_point(value: Column) -> Column:
    return value.cast("double") / BILLION


def build_weighted_baskets(
    baskets: TrainingBaskets, half_life_months: float
) -> DataFrame:
    """One row per sale with its whole product set, age and weight, for inspection."""
    products = F.sort_array(F.flatten(F.collect_list("products"))).alias("products")
    blocks = baskets.weighted(half_life_months)
    sale = ("sale_id", "sale_datetime", "weight")
    whole = blocks.filter("blocks = 1").select(*sale, "products")
    rejoined = blocks.filter("blocks > 1").groupBy(*sale).agg(products)
    return whole.unionByName(rejoined).select(
        "sale_id",
        F.col("products").alias("basket"),
        "sale_datetime",
        baskets.months_old().alias("months_old"),
        from_fixed_point(F.col("weight")).alias("weight"),
    )


def compute_item_support(
    baskets: TrainingBaskets, half_life_months: float
) -> DataFrame:
    """Per product: the `baskets` holding it, and their summed weight as `support`."""
    return (
        explode_blocks(baskets.weighted(half_life_months), "weight")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("baskets"),
            from_fixed_point(F.sum("weight")).alias("support"),
        )
    )


def compute_cooccurrence(
    baskets: TrainingBaskets, half_life_months: float
) -> DataFrame:
    """Per `product_a` < `product_b`: the `baskets` holding both, and their summed `weight`."""
    return (
        co_purchases(baskets.weighted(half_life_months), "weight")
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("baskets"),
            from_fixed_point(F.sum("weight")).alias("weight"),
        )
    )


def compute_cosine_similarity(
    pairs: DataFrame, support: DataFrame, min_support: float, *carried: str
) -> DataFrame:
    """The `similarity` of the co-occurring pairs in which both products have enough support."""
    supported = support.filter(F.col("support") >= min_support)
    for side in ("a", "b"):
        norms = supported.selectExpr(
            f"product_id AS product_{side}", f"sqrt(support) AS norm_{side}"
        )
        pairs = pairs.join(norms, f"product_{side}")
    similarity = from_fixed_point(
        to_fixed_point(F.expr("weight / (norm_a * norm_b + 1e-9)"))
    )
    return pairs.select(*PAIR_KEY, "baskets", *carried, similarity.alias("similarity"))


def select_top_neighbors(similar: DataFrame, k: int) -> DataFrame:
    """Each product's `k` most similar products by their nine-place `similarity`, ties by lower id."""
    # In a shuffle, billionths compress to half of what the same figures take as doubles.
    whole = similar.withColumn("similarity", to_fixed_point(F.col("similarity")))
    directed = symmetrize_pairs(whole, "product_id", "neighbor_id")
    order = [F.desc("similarity"), F.asc("neighbor_id")]
    best = top_k_per_group(directed, ["product_id"], k, order, "neighbor_rank")
    return best.withColumn("similarity", from_fixed_point(F.col("similarity")))


def fit(
    baskets: TrainingBaskets, options: TrainingOptions = DEFAULT_TRAINING
) -> SimilarityModel:
    """The model of the baskets. Its neighbours are still lazy, and carry their shared `baskets`."""
    support, giants = run_concurrently(
        baskets.blocks.sparkSession,
        lambda: materialize(
            compute_item_support(baskets, options.half_life_months), "support"
        ),
        lambda: GiantBaskets(baskets.weighted(options.half_life_months)),
    )
    if giants:
        others = co_purchases(giants.others, "weight").withColumn("baskets", F.lit(1))
        pairs = compute_cooccurrence_with_large_baskets(
            giants, others, support, options
        )
    else:
        pairs = compute_cooccurrence(baskets, options.half_life_months)
    similar = compute_cosine_similarity(pairs, support, options.min_support)
    return SimilarityModel(select_top_neighbors(similar, options.neighbors), support)


def train(
    lines: DataFrame, sales: DataFrame, options: TrainingOptions = DEFAULT_TRAINING
) -> SimilarityModel:
    """A model that is computed once and can be read many times within this application."""
    model = fit(TrainingBaskets.of(lines, sales), options)
    return SimilarityModel(
        materialize(model.neighbors.select(*NEIGHBORS), "model"), model.support
    )


def compute_cooccurrence_with_large_baskets(
    giants: GiantBaskets,
    others: DataFrame,
    support: DataFrame,
    options: TrainingOptions,
) -> DataFrame:
    """`cooccurrence` from the giants and from the `baskets` and `weight` that all `others` give a pair.

    Pairs that share only giants are left out, unless that could make them best neighbours.
    """
    overlaps = choose_overlap_strategy(giants)
    seen = others.unionByName(
        _find_candidate_pairs(giants, overlaps, support, options),
        allowMissingColumns=True,
    )
    counts = seen.groupBy(*PAIR_KEY).agg(
        total("baskets").alias("others"), total("weight").alias("own_weight")
    )
    return overlaps.beside(counts).select(
        *PAIR_KEY,
        F.expr("others + coalesce(giants, 0) AS baskets"),
        from_fixed_point(F.expr("own_weight + coalesce(weight, 0)")).alias("weight"),
    )


def _find_candidate_pairs(
    giants: GiantBaskets,
    overlaps: CohortOverlaps | BitsetOverlaps,
    support: DataFrame,
    options: TrainingOptions,
) -> DataFrame:
    """The pairs in which sharing only giants can make one product a best neighbour of the other.

    All products of a cohort are pulled alike by any other, so each needs only its cohort's strongest
    few. A product that pulls almost as much contends too, since rounding could tie it with them.
    """
    places = options.neighbors + 1
    by_id = [F.asc("other_id")]
    held = giants.cohorts.join(
        support.filter(F.col("support") >= options.min_support), "product_id"
    )
    others = held.selectExpr(
        "cohort AS other_cohort", "product_id AS other_id", "support"
    )
    others = top_k_per_group(others, ["other_cohort", "support"], places, by_id, "tie")
    margin = _SAFE_LEAD * math.sqrt(support.agg(F.max("support")).first()[0])
    rivals = overlaps.rivals(others, places, margin)
    rivals = materialize(
        top_k_per_group(rivals, ["cohort", "weight", "pull"], places, by_id, "tie"),
        "rivals",
    )
    strongest = top_k_per_group(rivals, ["cohort"], places, [F.desc("pull")], "place")
    cuts = strongest.groupBy("cohort").agg(F.min("pull").alias("cut"))
    contenders = join_to_aggregate(rivals, cuts, "cohort").filter(
        F.expr("cut - pull") <= margin
    )
    return (
        join_to_aggregate(held.select("cohort", "product_id"), contenders, "cohort")
        .filter("product_id != other_id")
        .selectExpr(
            "least(product_id, other_id) AS product_a",
            "greatest(product_id, other_id) AS product_b",
        )
    )
