import math
import random
from collections import Counter

import pytest

from tests.support import assert_same_rows, make_df
from tillworks.operators import cold_start
from tillworks.operators.cold_start import recommend_from_proxies
from tillworks.schemas import PRODUCTS
from tillworks.scratch import materialize


@pytest.mark.parametrize(
    "max_subset_words", [8, 2], ids=["by subsets", "partly word by word"]
)
def test_proxy_selection_matches_brute_force_search(spark, max_subset_words):
    rng = random.Random(0)
    vocabulary = "Red red blue Café cafe mug tea 12 pot lid big".split()
    names = {
        product_id: rng.choices([*vocabulary, f"own{product_id}"], k=rng.randrange(7))
        for product_id in range(200)
    }
    categories = {
        product_id: (rng.choice(["Home", "home", None]), rng.choice(["Home", None]))
        for product_id in names
    }
    columns = ("product_id", "name", "category", "subcategory")
    products = [
        dict(
            zip(
                columns,
                (
                    product_id,
                    "-_ ".join(names[product_id]) or None,
                    *categories[product_id],
                ),
            )
        )
        for product_id in names
    ]
    model = {
        product_id: list(range(product_id + 1, product_id + 2 + product_id % 7))
        for product_id in names
        if product_id % 3 == 0
    }

    words = {
        product_id: {word.lower() for word in name}
        for product_id, name in names.items()
    }
    doc_freq = Counter(word for word_set in words.values() for word in word_set)
    squared_idf = {
        word: math.log(1 + len(names) / count) ** 2 for word, count in doc_freq.items()
    }

    def cosine(a, b):
        dot_product, sq_norm_a, sq_norm_b = (
            sum(map(squared_idf.get, word_set))
            for word_set in (words[a] & words[b], words[a], words[b])
        )
        return round(dot_product / math.sqrt(sq_norm_a * sq_norm_b), 9)

    expected = []
    for product_id in names.keys() - model.keys():
        candidates = [
            other
            for other in model
            if categories[other] == categories[product_id]
            and words[other] & words[product_id]
        ]
        proxy = min(
            candidates,
            key=lambda other: (-cosine(product_id, other), other),
            default=None,
        )
        expected.append(
            (product_id, None, None, [])
            if proxy is None
            else (product_id, proxy, cosine(product_id, proxy), model[proxy][:5])
        )

    neighbor_rows = [
        (product_id, neighbor, rank)
        for product_id, neighbors in model.items()
        for rank, neighbor in enumerate(neighbors, 1)
    ]
    neighbors_df = spark.createDataFrame(
        neighbor_rows, "product_id long, neighbor_id long, neighbor_rank int"
    ).coalesce(1)
    products_df = make_df(spark, PRODUCTS.columns, products)
    actual_df = recommend_from_proxies(
        products_df, neighbors_df, max_subset_words=max_subset_words
    )
    assert_same_rows(actual_df.collect(), expected)


def test_candidate_count_is_bounded_for_long_similar_names(spark):
    name_expr = "concat('the very same nine words are in all names ', id div 2, ' size', id % 5) AS name"
    category_exprs = "'a' AS category", "'b' AS subcategory"
    products_df = spark.range(2_000).selectExpr(
        "id AS product_id", name_expr, *category_exprs, "id % 2 = 0 AS modelled"
    )
    vectors_df = cold_start._vectorize_names(products_df)
    assert (
        cold_start._find_proxy_candidates(
            materialize(vectors_df, "names"), cold_start.MAX_SUBSET_WORDS
        ).count()
        <= 3 * 1_000
    )
