import json
import random
from collections import Counter
from datetime import datetime
from itertools import combinations, combinations_with_replacement

import pytest

from tests.support import make_df, make_sale_lines_df, collect_tuples
from tillworks import schemas
from tillworks.operators import baskets, bundles, graph, similarity
from tillworks.operators.similarity import TrainingBaskets, TrainingOptions

SIX_BASKETS = dict(enumerate([[1, 2], [1, 3], [4, 5], [1, 2, 3], [4, 6], [1, 4]]))
NO_DECAY = TrainingOptions(half_life_months=0, min_support=1)


def random_baskets(seed, count=60, products=25):
    """Generate small baskets with duplicates and nulls, plus one that holds about a third of all lines."""
    rng = random.Random(seed)
    product_ids = [None, -(2**63), 2**63 - 1, *range(products)]
    small_baskets = {
        sale_id: rng.choices(product_ids, k=rng.randrange(7))
        for sale_id in range(count)
    }
    return small_baskets | {-1: rng.choices(product_ids, k=count * 3 // 2)}


def product_sets(products_by_sale):
    return [sorted(set(products) - {None}) for products in products_by_sale.values()]


def make_model_df(spark, rows):
    return spark.createDataFrame(
        rows, "product_id long, neighbor_id long, similarity double"
    )


def test_weights_halve_every_six_calendar_months(spark):
    times = [datetime(2024, 2, 1), datetime(2024, 1, 31), datetime(2023, 8, 15), None]
    headers = [
        {"sale_id": sale_id, "sale_datetime": time}
        for sale_id, time in enumerate(times)
    ]
    headers.append({"sale_id": 99, "sale_datetime": datetime(2030, 1, 1)})
    lines_df = make_sale_lines_df(
        spark, {sale_id: [2, 1, 2, 3] for sale_id in range(5)}
    )
    training_baskets = TrainingBaskets.of(
        lines_df, make_df(spark, schemas.SALES.columns, headers), block_size=2
    )
    weighted = collect_tuples(
        similarity.build_weighted_baskets(training_baskets, 6),
        "sale_id",
        "basket",
        "weight",
    )
    assert training_baskets.count == 5
    assert [weight for *_, weight in weighted] == [1, 0.890898718, 0.5, 1, 1]
    assert all(basket == [1, 2, 3] for _, basket, _ in weighted)


@pytest.mark.parametrize(
    "basket_count", [15, 10**11], ids=["few baskets", "beyond 64-bit sums"]
)
def test_fit_computes_cosine_similarity_from_counts(spark, basket_count):
    products_by_sale = dict(enumerate([[1, 2]] * 3 + [[1]] * 7 + [[2]] * 5))
    blocks_df = TrainingBaskets.of(
        make_sale_lines_df(spark, products_by_sale), None
    ).blocks
    model = similarity.fit(TrainingBaskets(blocks_df, basket_count, None))
    assert collect_tuples(model.neighbors, *similarity.NEIGHBORS) == [
        (1, 2, 0.335410197, 1),
        (2, 1, 0.335410197, 1),
    ]


def pair_counts(products_by_sale):
    itemsets = product_sets(products_by_sale)
    return Counter(
        pair for basket in itemsets for pair in combinations_with_replacement(basket, 2)
    )


def test_splitting_baskets_into_blocks_preserves_pair_counts(spark):
    products_by_sale = random_baskets(1)
    counts_df = baskets.basket_counts(
        make_sale_lines_df(spark, products_by_sale), block_size=3
    )
    assert {(a, b): n for a, b, n in counts_df.collect()} == pair_counts(
        products_by_sale
    )


def test_applying_count_deltas_matches_full_recount(spark):
    before = random_baskets(1)
    extra = random_baskets(2, products=40)
    after = {
        sale_id: products[2:] + extra[sale_id][::3]
        for sale_id, products in before.items()
    }
    signed_df = make_sale_lines_df(spark, before).selectExpr("*", "-1 AS sign")
    signed_df = signed_df.union(
        make_sale_lines_df(spark, after).selectExpr("*", "1 AS sign")
    )
    counts = pair_counts(before)
    for a, b, delta in baskets.basket_count_changes(signed_df, block_size=3).collect():
        counts[a, b] += delta
    assert counts == pair_counts(after)


def test_bundles_match_brute_force(spark):
    products_by_sale = random_baskets(5, count=200, products=6)
    itemsets = product_sets(products_by_sale)
    counts = Counter(
        bundle
        for basket in itemsets
        for size in (2, 3, 4)
        for bundle in combinations(basket, size)
    )
    actual = bundles.find_frequent_bundles(
        make_sale_lines_df(spark, products_by_sale), min_baskets=3, block_size=3
    ).collect()
    assert {tuple(row.products): row.baskets for row in actual} == {
        bundle: count for bundle, count in counts.items() if count >= 3
    }
    assert max(row.bundle_size for row in actual) == 4


def test_long_shuffled_chain_converges_to_one_connected_component(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((leaf, 2_000) for leaf in range(1_000, 1_100))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    assert collect_tuples(graph.connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1_000) for node in [*range(1_001, 1_100), 2_000]),
    ]
