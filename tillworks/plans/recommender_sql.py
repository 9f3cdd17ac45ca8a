"""DuckDB SQL equivalents of the queries in `plans.recommender`.

Weights and similarities are fixed-point integers scaled by 1e9, so that their sums are exact.
"""

from tillworks.plans.ingestion_sql import DECODED_CTES, upsert_sql
from tillworks.schemas import SALE_LINES, SALES


def similarity_model_sql(
    lines: str = "erp_sales_items", sales: str = "erp_sales", half_life: int = 6
) -> str:
    """Build the `items`, `support`, `pairs` and `model` CTEs."""
    decay_weight = (
        f"floor(0.5 ^ (months_old / {half_life}) * 1e9 + 0.5)" if half_life else "NULL"
    )
    return f"""
items AS MATERIALIZED (
    SELECT *, coalesce({decay_weight}, 1e9)::bigint AS weight
    FROM (SELECT *, date_diff('month', date_trunc('month', sale_datetime),
                              date_trunc('month', max(sale_datetime) OVER ()))::int AS months_old
          FROM (SELECT DISTINCT sale_id, product_id, sale_datetime
                FROM {lines} LEFT JOIN {sales} USING (sale_id) WHERE product_id IS NOT NULL))),
support AS (SELECT product_id, count(*) AS baskets, sum(weight) / 1e9 AS support FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS baskets, sum(a.weight) / 1e9 AS weight
    FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <> b.product_id GROUP BY 1, 2),
model AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY points DESC, neighbor_id)::int
                  AS neighbor_rank
    FROM (SELECT pairs.product_id, other_id AS neighbor_id, pairs.baskets AS shared_baskets,
                 floor(weight / (sqrt(a.support) * sqrt(b.support) + 1e-9) * 1e9 + 0.5)::bigint
                     AS points
          FROM pairs JOIN support a USING (product_id) JOIN support b ON b.product_id = other_id
          WHERE a.support >= 5 AND b.support >= 5)
    QUALIFY neighbor_rank <= 100)"""


def rank_recommendations_sql(lines: str, basket_key: str = "sale_id") -> str:
    """Build the `bought`, `candidates` and `ranked` (top five per basket) CTEs. Requires the `model` CTE."""
    return f"""
bought AS (SELECT DISTINCT {basket_key}, product_id FROM {lines} WHERE product_id IS NOT NULL),
candidates AS (
    SELECT {basket_key}, neighbor_id AS product_id, sum(points) AS points, count(*)::int AS contributors,
           first(product_id ORDER BY points DESC, product_id) AS main_product_id,
           max(points) / 1e9 AS main_similarity
    FROM bought JOIN model USING (product_id) GROUP BY 1, 2),
ranked AS (
    SELECT *, points / 1e9 AS score,
           row_number() OVER (PARTITION BY {basket_key} ORDER BY points DESC, product_id)::int AS ranking
    FROM candidates ANTI JOIN bought USING ({basket_key}, product_id) QUALIFY ranking <= 5)"""


MODEL_CTES = similarity_model_sql()

TRAINING_BASKETS = f"""
WITH {MODEL_CTES}
SELECT sale_id, list(product_id ORDER BY product_id) AS basket, sale_datetime, months_old,
       weight / 1e9 AS weight
FROM items GROUP BY ALL"""

ITEM_SUPPORT = (
    f"WITH {MODEL_CTES} SELECT *, s.support >= 5 AS meets_minimum FROM support s"
)

PRODUCT_COOCCURRENCE = f"WITH {MODEL_CTES} FROM pairs"

TRAIN_SIMILARITY_MODEL = f"""
WITH {MODEL_CTES} SELECT product_id, neighbor_id, points / 1e9 AS similarity, neighbor_rank FROM model"""

SIMILARITY_WITHOUT_DECAY = f"""
WITH {similarity_model_sql(half_life=0)}
SELECT product_id, neighbor_id, shared_baskets, points / 1e9 AS similarity, neighbor_rank FROM model"""

RECOMMEND_ALL_SALES = f"""
WITH {MODEL_CTES}, {rank_recommendations_sql("erp_sales_items")},
spans AS (
    SELECT *, points - min(points) OVER sale AS above,
           nullif(max(points) OVER sale - min(points) OVER sale, 0) AS span, count(*) OVER sale AS n
    FROM ranked WINDOW sale AS (PARTITION BY sale_id))
SELECT sale_id, ranking, customer_id, product_id,
       coalesce(name, 'Producto #' || product_id) AS product_name,
       coalesce(category, 'Sin categoría') AS category, score,
       coalesce((20000 * above + span) // (2 * span), 0) / 100 AS score_percentage,
       least(coalesce((24000 * above + span) // (2 * span), 0), 10000) / 100 AS confidence_percentage,
       ((20000 * (n - ranking + 1) + n) // (2 * n)) / 100 AS ranking_percentage
FROM spans LEFT JOIN erp_sales USING (sale_id) LEFT JOIN erp_products USING (product_id)"""

RESCORE_STORED_DOCUMENTS = f"""
WITH {MODEL_CTES}, {rank_recommendations_sql("erp_sales_items SEMI JOIN reco_documents USING (sale_id)")},
lists AS (
    SELECT sale_id, algo, has_lines,
           coalesce([e.product_id FOR e IN recommendations IF e.product_id IS NOT NULL], [])
               AS old_products,
           CASE WHEN has_lines THEN coalesce(best, []) ELSE old_products END AS new_products
    FROM (SELECT *, sale_id IN (SELECT sale_id FROM bought) AS has_lines FROM reco_documents)
    LEFT JOIN (SELECT sale_id, list(product_id ORDER BY ranking) AS best FROM ranked GROUP BY 1)
    USING (sale_id))
SELECT sale_id,
       CASE WHEN NOT has_lines THEN 'no_lines' WHEN old_products = new_products THEN 'same'
            ELSE 'changed' END AS outcome,
       old_products, new_products,
       len(list_intersect(old_products, new_products))::int AS kept_products,
       CASE WHEN has_lines THEN 'itemcf_cosine_v1' ELSE algo END AS algo
FROM lists"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {MODEL_CTES}, {rank_recommendations_sql("erp_sales_items")}
SELECT sale_id, ranking, product_id, score, contributors, main_product_id, main_similarity
FROM ranked"""

RECOMMEND_FOR_CUSTOMERS = f"""
WITH {MODEL_CTES},
history AS (FROM erp_sales_items JOIN erp_sales USING (sale_id) WHERE customer_id IS NOT NULL),
{rank_recommendations_sql("history", "customer_id")}
SELECT customer_id, ranking, product_id, score FROM ranked"""

_HIT_RATES_SQL = " UNION ALL ".join(
    f"""(
WITH {similarity_model_sql("older", half_life=half_life)}, {rank_recommendations_sql("shown")}
SELECT {half_life} AS half_life_months, count(*) AS test_baskets,
       count(*) FILTER (tests.sale_id IN (SELECT sale_id FROM ranked)) AS served_baskets,
       count(ranking) AS hits, avg((ranking IS NOT NULL)::int) AS hit_rate,
       avg(coalesce(1 / ranking, 0)) AS mean_reciprocal_rank
FROM tests LEFT JOIN ranked ON ranked.sale_id = tests.sale_id AND product_id = hidden_id)"""
    for half_life in (0, 3, 6, 12)
)

EVALUATE_RECOMMENDER = f"""
WITH aged AS MATERIALIZED (
    SELECT sale_id, line_n, product_id, months_old
    FROM erp_sales_items JOIN ({TRAINING_BASKETS}) USING (sale_id) WHERE product_id IS NOT NULL),
older AS (SELECT sale_id, product_id FROM aged WHERE months_old > 2),
tests AS (
    SELECT sale_id, arg_min(product_id, line_n) AS hidden_id
    FROM aged WHERE months_old <= 2 GROUP BY 1 HAVING count(DISTINCT product_id) >= 2),
shown AS (FROM aged JOIN tests USING (sale_id) WHERE product_id <> hidden_id)
FROM ({_HIT_RATES_SQL})"""

MODEL_COVERAGE = f"""
WITH {MODEL_CTES}
SELECT category, count(*) AS products,
       count(*) FILTER (product_id IN (SELECT product_id FROM items)) AS sold_products,
       count(*) FILTER (product_id IN (SELECT product_id FROM support s WHERE s.support >= 5))
           AS supported_products,
       count(*) FILTER (product_id IN (SELECT product_id FROM model)) AS modelled_products,
       count(*) FILTER (product_id IN (SELECT neighbor_id FROM model)) AS reachable_products
FROM erp_products GROUP BY 1"""

_NEIGHBOR_LISTS_SQL = """
SELECT product_id, list(neighbor_id ORDER BY neighbor_rank) AS ids, max(points) / 1e9 AS best
FROM model GROUP BY 1"""

RETRAIN_AFTER_INGEST = f"""
WITH {DECODED_CTES}, final_lines AS ({upsert_sql(SALE_LINES)}), final_sales AS ({upsert_sql(SALES)}),
earlier AS (WITH {MODEL_CTES} {_NEIGHBOR_LISTS_SQL}),
later AS (WITH {similarity_model_sql("final_lines", "final_sales")} {_NEIGHBOR_LISTS_SQL})
SELECT product_id, coalesce(len(earlier.ids), 0)::int AS old_neighbors,
       coalesce(len(later.ids), 0)::int AS new_neighbors,
       coalesce(len(list_intersect(earlier.ids, later.ids)), 0)::int AS shared_neighbors,
       earlier.ids[1] AS old_best_id, later.ids[1] AS new_best_id, later.best AS new_best_similarity
FROM earlier FULL JOIN later USING (product_id)"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {MODEL_CTES},
links AS (
    SELECT unnest([product_id, neighbor_id]) AS member, unnest([neighbor_id, product_id]) AS linked
    FROM model WHERE points >= 150000000),
reach(product_id, member) AS (
    SELECT DISTINCT product_id, product_id FROM model
    UNION SELECT product_id, linked FROM reach JOIN links USING (member))
SELECT product_id, min(member) AS family_id, count(*) AS family_size FROM reach GROUP BY 1"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {MODEL_CTES},
edges AS MATERIALIZED (
    SELECT product_id AS source, neighbor_id AS target,
           points / sum(points) OVER (PARTITION BY product_id) AS share
    FROM model WHERE points > 0),
nodes AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([source, target]) AS id FROM edges)),
flows AS MATERIALIZED (FROM (FROM edges UNION ALL SELECT id, id, 0 FROM nodes)),
ranks(step, id, n, centrality) AS (
    SELECT 0, id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15 / n + 0.85 * sum(share * centrality)
    FROM ranks JOIN flows ON source = id WHERE step < 20 GROUP BY 1, 2, 3)
SELECT id AS product_id, centrality, (SELECT count(*) FROM edges WHERE target = id) AS in_degree
FROM ranks WHERE step = 20"""

_ITEMSET_CTES = ", ".join(f"""
sets_{size} AS MATERIALIZED (
    FROM (SELECT sale_id, list_append(products, product_id) AS products,
                 expected * share AS expected, total
          FROM sets_{size - 1} JOIN items USING (sale_id, total) WHERE product_id > products[-1])
    QUALIFY count(*) OVER (PARTITION BY products) >= 20)""" for size in (2, 3, 4))

FREQUENT_BUNDLES = f"""
WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) / total AS share
    FROM (SELECT DISTINCT sale_id, product_id, count(DISTINCT sale_id) OVER () AS total
          FROM erp_sales_items WHERE product_id IS NOT NULL)),
sets_1 AS (SELECT sale_id, [product_id] AS products, share AS expected, total FROM items),
{_ITEMSET_CTES}
SELECT products, len(products)::int AS bundle_size, count(*) AS baskets,
       count(*) / any_value(total) / any_value(expected) AS lift
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY 1"""

COLD_START_RECOMMENDATIONS = rf"""
WITH {MODEL_CTES},
lists AS (SELECT product_id AS proxy_id, list(neighbor_id ORDER BY neighbor_rank)[:5] AS best FROM model GROUP BY 1),
words AS (
    SELECT *, ln(1 + (SELECT count(*) FROM erp_products) / count(*) OVER (PARTITION BY word)) ^ 2 AS square
    FROM (SELECT DISTINCT product_id, category, subcategory,
                 unnest(regexp_extract_all(lower(name), '[\pL\p{{Nd}}]+')) AS word FROM erp_products)),
normed AS (SELECT *, sqrt(sum(square) OVER (PARTITION BY product_id)) AS norm FROM words),
proxies AS (
    SELECT a.product_id, proxy_id, any_value(best) AS best,
           floor(sum(a.square / (a.norm * b.norm)) * 1e9 + 0.5) / 1e9 AS name_similarity
    FROM normed a JOIN normed b USING (word) JOIN lists ON proxy_id = b.product_id
    WHERE a.category IS NOT DISTINCT FROM b.category AND a.subcategory IS NOT DISTINCT FROM b.subcategory
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY name_similarity DESC, proxy_id) = 1)
SELECT product_id, proxy_id, name_similarity, coalesce(best, []) AS recommended_products
FROM erp_products ANTI JOIN model USING (product_id) LEFT JOIN proxies USING (product_id)"""

NEXT_PURCHASE_PRODUCTS = """
WITH baskets AS (
    SELECT sale_id, customer_id, sale_datetime, list(DISTINCT product_id) AS products
    FROM erp_sales_items JOIN erp_sales USING (sale_id)
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND sale_datetime IS NOT NULL GROUP BY ALL),
transitions AS MATERIALIZED (
    SELECT products, lead(products) OVER (PARTITION BY customer_id ORDER BY sale_datetime, sale_id) AS next
    FROM baskets QUALIFY next IS NOT NULL),
starts AS (SELECT unnest(products) AS product_id, next FROM transitions),
ends AS (SELECT next_id, count(*) AS to_count FROM (SELECT unnest(next) AS next_id FROM transitions) GROUP BY 1),
pairs AS (
    SELECT product_id, next_id, count(*) AS pair_count
    FROM (SELECT product_id, unnest(next) AS next_id FROM starts) GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, next_id)::int AS ranking,
       next_id, pair_count, from_count, pair_count / from_count AS probability,
       pair_count / from_count / (to_count / (SELECT count(*) FROM transitions)) AS lift
FROM pairs JOIN ends USING (next_id)
JOIN (SELECT product_id, count(*) AS from_count FROM starts GROUP BY 1 HAVING from_count >= 5) USING (product_id)
QUALIFY ranking <= 5"""
