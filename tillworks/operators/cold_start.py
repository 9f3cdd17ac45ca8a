"""Cold-start recommendations that use the modelled product with the most similar name as a proxy.

Names are compared within a category and subcategory by the cosine similarity of their IDF-weighted words.
Joining on common words would effectively cross join a subcategory, so candidates are pruned instead. Among
the modelled names that contain a given set of words, the one with the lowest norm is the most similar to any
name that shares exactly that set. Each subset of a name's most frequent words therefore yields one candidate,
and only the remaining, rarer words are joined individually. Words that always co-occur share one join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import join_to_aggregate, top_k_per_group, union_all
from tillworks.operators.scoring import RECOMMENDATIONS
from tillworks.operators.similarity import to_fixed_point, from_fixed_point
from tillworks.scratch import materialize

# Maximum words per name to match by subset, counting only those found in both modelled and cold-start names.
MAX_SUBSET_WORDS = 8


def recommend_from_proxies(
    products: DataFrame,
    neighbors: DataFrame,
    k: int = RECOMMENDATIONS,
    max_subset_words: int = MAX_SUBSET_WORDS,
) -> DataFrame:
    """Return each cold-start product's `proxy_id`, their `name_similarity` and the proxy's top `k` neighbors."""
    top_neighbors = F.expr(
        "sort_array(collect_list(struct(neighbor_rank, neighbor_id))).neighbor_id AS best"
    )
    neighbor_lists = (
        neighbors.filter(F.col("neighbor_rank") <= k)
        .groupBy("product_id")
        .agg(top_neighbors)
    )
    catalogue = products.join(neighbor_lists, "product_id", "left").withColumn(
        "modelled", F.expr("best IS NOT NULL")
    )
    name_features = materialize(_vectorize_names(catalogue), "names")

    vectors = name_features.select("product_id", "words", "norm")
    dot_product = "aggregate(array_intersect(words, proxy_words), 0D, (sum, word) -> sum + word.square)"
    cosine = from_fixed_point(
        to_fixed_point(F.expr(f"{dot_product} / (norm * proxy_norm)"))
    )
    scored = (
        _find_proxy_candidates(name_features, max_subset_words)
        .join(vectors, "product_id")
        .join(vectors.toDF("proxy_id", "proxy_words", "proxy_norm"), "proxy_id")
        .select("product_id", "proxy_id", cosine.alias("name_similarity"))
    )
    proxies = top_k_per_group(
        scored,
        ["product_id"],
        1,
        [F.desc("name_similarity"), F.asc("proxy_id")],
        "place",
    )
    return (
        catalogue.filter("NOT modelled")
        .select("product_id")
        .join(
            proxies.join(neighbor_lists.toDF("proxy_id", "best"), "proxy_id"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "proxy_id",
            "name_similarity",
            "coalesce(best, array()) AS recommended_products",
        )
    )


def _vectorize_names(catalogue: DataFrame) -> DataFrame:
    """Return each product's `words` with their squared IDF weights, the vector `norm` and its join `keys`.

    A key identifies the words that occur in exactly the same products of a category and subcategory, provided
    these include both a modelled and a cold-start product. Keys are sorted by descending frequency.
    """
    words = catalogue.selectExpr(
        "product_id",
        "modelled",
        r"explode(array_distinct(regexp_extract_all(lower(name), r'[\p{L}\p{Nd}]+', 0))) AS word",
        "to_json(struct(category, subcategory)) AS shelf",
    )
    words = materialize(
        words.withColumn("key", F.xxhash64("shelf", "word")).drop("shelf"), "words"
    )
    weights = words.groupBy("word").agg(
        F.pow(F.log(1 + catalogue.count() / F.count("*")), 2).alias("square")
    )
    signature = "struct(-count(*) AS rarity, bit_xor(xxhash64(product_id)) AS id)"
    signatures = words.groupBy("key").agg(
        F.expr(f"if(min(modelled) != max(modelled), {signature}, NULL) AS holders")
    )
    return (
        join_to_aggregate(join_to_aggregate(words, weights, "word"), signatures, "key")
        .groupBy("product_id", "modelled")
        .agg(
            F.expr("sort_array(collect_list(struct(square, word))) AS words"),
            F.expr("sort_array(collect_set(holders)).id AS keys"),
        )
        .filter("size(keys) > 0")
        .withColumn(
            "norm",
            F.expr("sqrt(aggregate(words, 0D, (sum, word) -> sum + word.square))"),
        )
    )


def _find_proxy_candidates(
    name_features: DataFrame, max_subset_words: int
) -> DataFrame:
    min_norm = F.expr("min(struct(round(norm, 9) AS norm, product_id)) AS lightest")
    unmodelled = name_features.filter("NOT modelled").select("product_id", "keys")
    # Among modelled names with the same keys, only the one with the lowest norm can be selected as a proxy.
    proxies = (
        name_features.filter("modelled")
        .groupBy("keys")
        .agg(min_norm)
        .select("keys", "lightest.*")
    )
    common = f"slice(keys, 1, {max_subset_words})"
    rare = f"slice(keys, {max_subset_words + 1}, size(keys))"

    def explode_subsets(df: DataFrame) -> DataFrame:
        with_mask = df.selectExpr(
            "*", f"explode(sequence(1, shiftleft(1, size({common})) - 1)) AS chosen"
        )
        return with_mask.withColumn(
            "subset",
            F.expr(f"xxhash64(filter({common}, (key, at) -> getbit(chosen, at) = 1))"),
        )

    def join_on_word(product_keys: str, proxy_keys: str) -> DataFrame:
        inverted_index = proxies.selectExpr(
            "product_id AS proxy_id", f"explode({proxy_keys}) AS key"
        )
        return unmodelled.selectExpr(
            "product_id", f"explode({product_keys}) AS key"
        ).join(inverted_index, "key")

    subset_index = (
        explode_subsets(proxies)
        .groupBy("subset")
        .agg(min_norm)
        .selectExpr("subset", "lightest.product_id AS proxy_id")
    )
    matches = (
        join_to_aggregate(explode_subsets(unmodelled), subset_index, "subset"),
        join_on_word(rare, "keys"),
        join_on_word(common, rare),
    )
    return union_all(
        pairs.select("product_id", "proxy_id") for pairs in matches
    ).distinct()
