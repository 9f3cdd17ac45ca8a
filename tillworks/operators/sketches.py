"""Approximate aggregations with known error bounds, for datasets too large for exact computation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.baskets import (
    HAS_PAIRS,
    PAIR_KEY,
    build_basket_blocks,
    bought,
    co_purchases,
)
from tillworks.operators.relational import join_to_aggregate
from tillworks.scratch import materialize

PERCENT_POINTS = (25, 50, 75, 90, 99)

COUNTERS = {"product_id": "bigint", "lines": "bigint"}

# 16,384 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers for each day and store."""
    return (
        sales.dropna(subset=["sale_datetime", "store_id", "customer_id"])
        .groupBy(F.to_date("sale_datetime").alias("sale_date"), "store_id")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year and `all`, per store and overall (null `store_id`)."""
    merge_aggs = [
        F.sum("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
    ]
    month = F.date_format("sale_date", "yyyy-MM").alias("month")
    return (
        sketches.groupBy(month, "store_id")
        .agg(*merge_aggs)
        .withColumn(
            "period_label", F.expr("explode(array(month, left(month, 4), 'all'))")
        )
        .withColumn("store_id", F.expr("explode(array(store_id, NULL))"))
        .groupBy("period_label", "store_id")
        .agg(*merge_aggs)
        .selectExpr(
            "* EXCEPT (customers)", "hll_sketch_estimate(customers) AS approx_customers"
        )
    )


def estimate_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENT_POINTS, accuracy: int = 4_000
) -> DataFrame:
    """Estimate order value percentiles per store and overall (null `store_id`).

    The rank error is at most n / `accuracy`.
    """
    values = sales.filter("total_amount IS NOT NULL").selectExpr(
        "explode(array_distinct(array(NULL, store_id))) AS store_id", "total_amount"
    )
    values = values.withColumn("nearest", F.col("total_amount").cast("double"))
    quantiles = F.percentile_approx(
        "nearest", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates = (
        values.groupBy("store_id")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("percent_point"),
            quantiles.alias("picked"),
        )
        .selectExpr(
            "store_id AS store",
            "value_count",
            "inline(arrays_zip(percent_point, picked))",
        )
    )
    # The sketch stores doubles, which lose cents on very large totals. Join back to recover the exact decimal.
    return (
        values.join(
            materialize(estimates, "picks"),
            F.expr("store <=> store_id AND picked = nearest"),
        )
        .groupBy("store_id", "percent_point", "value_count")
        .agg(F.min("total_amount").alias("order_value"))
    )


def estimate_similar_products(
    lines: DataFrame,
    threshold: float = 0.2,
    min_baskets: int = 5,
    sample_size: int = 4_096,
) -> DataFrame:
    """Return the product pairs whose estimated cosine similarity is at least `threshold`.

    Uses coordinated sampling: each basket id is hashed to [0, 1), and each product samples the roughly
    `sample_size` baskets whose hash is below its sampling rate. All products share the hashes, so a pair
    is sampled at the lower of its two rates. The standard error is below 0.016 at the default size, and
    products in fewer baskets than the sample size are counted exactly.

    Prefix filtering prunes candidates before pairing. A product that needs n shared baskets to reach the
    threshold can skip its n - 1 largest baskets, which generate the most pairs. Samples are then
    intersected only for pairs that could still reach the threshold, so the pruning is lossless.
    """
    products = _sample_baskets(lines, min_baskets, sample_size)
    min_overlap = f"greatest({threshold**2}D * baskets, {threshold}D * sqrt({min_baskets} * baskets))"
    min_sample_overlap = f"least({min_overlap}, {threshold**2 * sample_size}D)"
    suffix_length = (
        f"int(greatest(least(ceil({min_sample_overlap} - 1e-9) - 1, size(sample)), 0))"
    )
    products = materialize(
        products.selectExpr("*", f"{suffix_length} AS spared"), "samples"
    )
    prefixes = products.selectExpr(
        "product_id", "explode(slice(sample, 1, size(sample) - spared)) AS sale_id"
    )
    pairs = (
        co_purchases(
            materialize(build_basket_blocks(prefixes).filter(HAS_PAIRS), "blocks")
        )
        .groupBy(*PAIR_KEY)
        .count()
    )

    def join_products(df: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            side_df = products.selectExpr(
                f"product_id AS product_{side}",
                *(f"{c} AS {c}_{side}" for c in columns),
            )
            df = df.join(side_df, f"product_{side}")
        return df

    def estimate_cosine(sample_overlap: str) -> Column:
        overlap = f"({sample_overlap}) * greatest(1, baskets_a / {sample_size}, baskets_b / {sample_size})"
        return F.expr(
            f"least({overlap}, baskets_a, baskets_b) / sqrt(double(baskets_a) * baskets_b)"
        )

    candidates = join_products(pairs, "baskets", "spared").filter(
        estimate_cosine("count + greatest(spared_a, spared_b)") >= threshold
    )
    similarity = estimate_cosine("size(array_intersect(sample_a, sample_b))").alias(
        "est_similarity"
    )
    scored_pairs = join_products(candidates, "sample").select(
        *PAIR_KEY, "baskets_a", "baskets_b", similarity
    )
    return scored_pairs.filter(F.col("est_similarity") >= threshold)


def update_counters(
    counters: DataFrame, occurrences: DataFrame, capacity: int
) -> DataFrame:
    """Merge occurrences of `product_id` into a Misra-Gries summary of at most `capacity` counters.

    The row with a null product holds the exact total N. Regardless of batching, each counter
    undercounts by at most N / (`capacity` + 1): see Agarwal et al., "Mergeable Summaries", PODS 2012.
    """
    increments = bought(occurrences).selectExpr(
        "explode(array(product_id, NULL)) AS product_id", "1L AS lines"
    )
    merged = (
        counters.unionByName(increments)
        .groupBy("product_id")
        .agg(F.sum("lines").alias("lines"))
    )
    top_counters = merged.orderBy(
        F.desc("lines"), F.asc_nulls_first("product_id")
    ).limit(capacity + 2)
    decrement = f"if(count(*) OVER () = {capacity + 2}, min(lines) OVER (), 0)"
    return top_counters.selectExpr(
        "product_id", f"lines - if(product_id IS NULL, 0, {decrement}) AS lines"
    ).filter("lines > 0")


def find_heavy_hitters(
    counters: DataFrame, min_share: float, capacity: int
) -> DataFrame:
    """Return every product that may reach `min_share` of all occurrences, allowing for undercounting."""
    total_lines = "max(if(product_id IS NULL, lines, NULL)) OVER () AS total_lines"
    return (
        counters.selectExpr("product_id", "lines AS est_lines", total_lines)
        .filter("product_id IS NOT NULL")
        .filter(F.col("est_lines") >= (min_share - 1 / capacity) * F.col("total_lines"))
    )


def _sample_baskets(lines: DataFrame, min_baskets: int, sample_size: int) -> DataFrame:
    """Return the basket count and a basket `sample` for each product in at least `min_baskets` baskets.

    Each sample is sorted by ascending basket size.
    """
    items = bought(lines).select("sale_id", "product_id").distinct()
    counts = (
        items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    uniform_hash = "shiftrightunsigned(xxhash64(sale_id), 11) / pow(2, 53)"
    sample = materialize(
        join_to_aggregate(items, counts, "product_id").filter(
            f"{uniform_hash} * baskets < {sample_size}"
        ),
        "sample",
    )
    return (
        join_to_aggregate(sample, sample.groupBy("sale_id").count(), "sale_id")
        .groupBy("product_id", "baskets")
        .agg(
            F.expr("sort_array(collect_list(struct(count, sale_id))).sale_id AS sample")
        )
    )
