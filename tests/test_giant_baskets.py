"""Handling giant baskets separately must avoid generating their pairs without changing any result."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows, make_df, make_sale_lines_df, collect_tuples
from tillworks.operators import bundles, giant_overlaps, similarity, sketches
from tillworks.operators.giant_baskets import GiantBaskets
from tillworks.operators.similarity import TrainingBaskets, TrainingOptions
from tillworks.schemas import SALES


@pytest.mark.parametrize(
    ("giants", "giant_year"),
    [(3, 2024), (3, 2011), (3, 1990), (200, 2023)],
    ids=["recent", "so old that rounding ties", "weightless", "many"],
)
def test_neighbors_match_full_pair_expansion(spark, giants, giant_year):
    rng = random.Random(giant_year)
    products_by_sale = {
        sale_id: rng.sample(range(120), rng.choice([1, 1, 2, 3]))
        for sale_id in range(400)
    }
    products_by_sale |= {
        -(2**63) + i: rng.sample(range(130), 90) for i in range(giants)
    }
    headers = [
        {
            "sale_id": sale_id,
            "sale_datetime": datetime(
                giant_year if sale_id < 0 else 2024, rng.randint(1, 12), 1
            ),
        }
        for sale_id in products_by_sale
    ]
    lines_df = make_sale_lines_df(spark, products_by_sale)
    sales_df = make_df(spark, SALES.columns, headers)
    split, unsplit = (
        TrainingBaskets.of(lines_df, sales_df, block_size) for block_size in (10, 1_000)
    )
    assert GiantBaskets(split.blocks) and not GiantBaskets(unsplit.blocks)
    options = TrainingOptions(min_support=1, neighbors=8)
    actual, expected = (
        collect_tuples(similarity.fit(baskets, options).neighbors)
        for baskets in (split, unsplit)
    )
    assert actual == expected


@pytest.mark.parametrize(
    "giant_year",
    [2024, 2011, 1990],
    ids=["recent", "so old that rounding ties", "weightless"],
)
def test_overlapping_giant_baskets_give_exact_model_without_pair_expansion(
    spark, monkeypatch, giant_year
):
    rng = random.Random(giant_year)
    products_by_sale = {sale_id: rng.sample(range(300), 2) for sale_id in range(500)}
    products_by_sale |= {-i: rng.sample(range(300), 100) for i in range(1, 13)}
    dates = {
        sale_id: datetime(giant_year if sale_id < 0 else 2024, rng.randint(10, 12), 1)
        for sale_id in products_by_sale
    }
    sales_df = make_df(
        spark,
        SALES.columns,
        [
            {"sale_id": sale_id, "sale_datetime": date}
            for sale_id, date in dates.items()
        ],
    )
    split, unsplit = (
        TrainingBaskets.of(
            make_sale_lines_df(spark, products_by_sale), sales_df, block_size
        )
        for block_size in (10, 1_000)
    )
    monkeypatch.setattr(giant_overlaps, "SLAB_PRODUCTS", 60)
    monkeypatch.delattr(GiantBaskets, "overlaps")
    options = TrainingOptions(min_support=1, neighbors=8)
    assert collect_tuples(similarity.fit(split, options).neighbors) == collect_tuples(
        similarity.fit(unsplit, options).neighbors
    )


def test_similar_products_include_giant_basket_counts(spark):
    rng = random.Random(1)
    products_by_sale = {sale_id: rng.sample(range(60), 2) for sale_id in range(150)}
    products_by_sale |= {-1: list(range(1_500)), -2: list(range(30, 1_600))}
    baskets = [
        sorted(product for product in basket if product < 60)
        for basket in products_by_sale.values()
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    exact = [
        (
            a,
            b,
            product_counts[a],
            product_counts[b],
            n / math.sqrt(product_counts[a] * product_counts[b]),
        )
        for (a, b), n in pair_counts.items()
    ]
    expected = [row for row in exact if min(row[2:4]) >= 5 and row[4] >= 0.2]
    assert_same_rows(
        sketches.estimate_similar_products(
            make_sale_lines_df(spark, products_by_sale)
        ).collect(),
        expected,
    )


def test_full_catalog_basket_avoids_pair_expansion(spark):
    """Expanding a basket of 20,000 products would generate 200 million pairs."""
    small_baskets_df = spark.range(120_000).selectExpr(
        "id div 2 AS sale_id", "id % 20000 AS product_id"
    )
    lines_df = small_baskets_df.union(spark.range(20_000).selectExpr("-1L", "id"))
    model = similarity.fit(
        TrainingBaskets.of(lines_df, None), TrainingOptions(neighbors=3)
    )
    neighbors_df = model.neighbors.filter("product_id = 19999")
    assert collect_tuples(neighbors_df, "neighbor_rank", "neighbor_id", "baskets") == [
        (1, 19_998, 7),
        (2, 0, 1),
        (3, 1, 1),
    ]
    assert bundles.find_frequent_bundles(lines_df, min_baskets=7).count() == 10_000
    assert sketches.estimate_similar_products(lines_df).count() == 10_000


def test_many_giant_baskets_avoid_pair_expansion(spark):
    """Expanding 200 baskets of 2,000 products would generate 400 million pairs. Each product is in four of these baskets."""
    small_baskets_df = spark.range(400_000).selectExpr(
        "id div 2 AS sale_id", "id % 100000 AS product_id"
    )
    giant_baskets_df = spark.range(400_000).selectExpr(
        "-1 - id div 2000", "(id div 2000 * 500 + id % 2000) % 100000"
    )
    lines_df = small_baskets_df.union(giant_baskets_df)
    model = similarity.fit(
        TrainingBaskets.of(lines_df, None), TrainingOptions(neighbors=3)
    )
    neighbors_df = model.neighbors.filter("product_id = 99999")
    assert collect_tuples(neighbors_df, "neighbor_rank", "neighbor_id", "baskets") == [
        (1, 99_998, 8),
        (2, 99_500, 4),
        (3, 99_501, 4),
    ]
    assert (
        bundles.find_frequent_bundles(lines_df, min_baskets=8, max_size=2).count()
        == 50_000
    )


def test_similar_products_exclude_largest_baskets_from_pair_expansion(
    spark, monkeypatch
):
    """Each product is in 200 identical two-product baskets and in four of the 200 larger baskets."""
    small_baskets_df = spark.range(400_000).selectExpr(
        "id div 2 AS sale_id", "id % 2000 AS product_id"
    )
    large_baskets_df = spark.range(8_000).selectExpr(
        "-1 - id div 40", "(id div 40 * 10 + id % 40) % 2000"
    )
    co_purchases_spy = Mock(wraps=sketches.co_purchases)
    monkeypatch.setattr(sketches, "co_purchases", co_purchases_spy)
    similar_df = sketches.estimate_similar_products(
        small_baskets_df.union(large_baskets_df)
    )
    assert collect_tuples(similar_df) == [
        (i, i + 1, 204, 204, 1) for i in range(0, 2_000, 2)
    ]
    assert co_purchases_spy.call_args.args[0].filter("sale_id < 0").isEmpty()


def test_finds_bundles_frequent_only_in_giant_baskets(spark):
    rng = random.Random(2)
    products_by_sale = {sale_id: rng.sample(range(40), 3) for sale_id in range(60)}
    products_by_sale |= {-i: rng.sample(range(40), 14) for i in range(1, 9)}
    counts = Counter(
        bundle
        for basket in products_by_sale.values()
        for size in (2, 3)
        for bundle in combinations(sorted(basket), size)
    )
    actual_df = bundles.find_frequent_bundles(
        make_sale_lines_df(spark, products_by_sale),
        min_baskets=3,
        max_size=3,
        block_size=4,
    )
    assert collect_tuples(actual_df, "products", "baskets") == sorted(
        (list(bundle), n) for bundle, n in counts.items() if n >= 3
    )
