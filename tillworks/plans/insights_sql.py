"""DuckDB reference SQL for the queries in `plans.insights`."""

from tillworks.plans.orders_sql import trim_sql


def _finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _to_decimal_sql(value: str) -> str:
    return f"({value})::varchar::decimal(30,20)"


def _to_fixed_point_sql(value: str) -> str:
    """Build SQL that converts a double's shortest decimal form to an integer in units of 1e-20."""
    return f"replace({_to_decimal_sql(value)}::varchar, '.', '')::hugeint"


_ENTRIES_CTE = f"""
entries AS MATERIALIZED (
    SELECT *, e.product_id, coalesce({_finite_or_null_sql("e.relevancia")}, {_finite_or_null_sql("e.score")}, 0) AS score
    FROM (SELECT sale_id, customer_id, sale_timestamp, algo, created_at, unnest(recommendations) AS e,
                 generate_subscripts(recommendations, 1)::int AS entry_position
          FROM reco_documents))"""

FLATTEN_RECOMMENDATIONS = f"""
WITH {_ENTRIES_CTE},
named AS (SELECT *, coalesce(nullif(e.product_name, ''), nullif(e.name, '')) AS own_name FROM entries)
SELECT sale_id, entry_position, product_id,
       coalesce(own_name, p.name, 'Producto #' || product_id) AS product_name,
       coalesce(nullif(e.category, ''), CASE WHEN own_name IS NULL THEN p.category END,
                'Sin categoría') AS category,
       score
FROM named LEFT JOIN erp_products p USING (product_id)"""

RERANK_RECOMMENDATIONS = f"""
WITH {_ENTRIES_CTE},
placed AS (
    SELECT *, count(*) OVER sale AS n,
           {_to_fixed_point_sql("score")} - {_to_fixed_point_sql("min(score) OVER sale")} AS above,
           nullif({_to_fixed_point_sql("max(score) OVER sale")} - {_to_fixed_point_sql("min(score) OVER sale")}, 0) AS span,
           coalesce({_to_decimal_sql(_finite_or_null_sql("e.relevancia_percentage"))},
                    {_to_decimal_sql(_finite_or_null_sql("e.score_percentage"))}) AS kept,
           row_number() OVER (sale ORDER BY round({_to_decimal_sql("score")}, 4) DESC, entry_position)::int
               AS ranking
    FROM entries WINDOW sale AS (PARTITION BY sale_id))
SELECT sale_id, ranking, entry_position, product_id, score,
       coalesce(round(kept, 2)::double, ((20000 * above + span) // (2 * span)) / 100, 0)
           AS score_percentage,
       coalesce(round({_to_decimal_sql(_finite_or_null_sql("e.confidence_percentage"))}, 2)::double,
                least(coalesce(round(kept * 1.2, 2)::double,
                               ((24000 * above + span) // (2 * span)) / 100, 0), 100))
           AS confidence_percentage,
       ((20000 * (n - ranking + 1) + n) // (2 * n)) / 100 AS ranking_percentage
FROM placed"""

PER_SALE_RECOMMENDATION_STATS = f"""
SELECT sale_id, count(*)::int AS entry_count, avg(score_percentage) AS avg_score_percentage,
       max(score_percentage) AS max_score_percentage,
       avg(confidence_percentage) AS avg_confidence_percentage
FROM ({RERANK_RECOMMENDATIONS}) GROUP BY 1"""

RECOMMENDATION_STATS = f"""
WITH {_ENTRIES_CTE}
SELECT (SELECT count(*) FROM reco_documents) AS document_count, count(*) AS entry_count,
       count(DISTINCT product_id) AS distinct_products, avg(score) AS avg_score,
       max(score) AS max_score, min(score) AS min_score
FROM entries"""

SCORE_HISTOGRAM = f"""
WITH {_ENTRIES_CTE},
bins AS (
    SELECT unnest(range(1, 21))::int AS bin_number, low, width
    FROM (SELECT min(score) AS low, (max(score) - min(score)) / 20 AS width FROM entries)
    WHERE low IS NOT NULL)
SELECT bin_number, low + (bin_number - 1) * width AS bin_low, low + bin_number * width AS bin_high,
       count(score) AS entry_count
FROM bins LEFT JOIN entries
  ON bin_number = least(coalesce(floor((score - low) / nullif(width, 0) + 1e-9), 0) + 1, 20)
GROUP BY ALL"""

MOST_RECOMMENDED_PRODUCTS = f"""
WITH firsts AS (
    SELECT product_id, product_name, category, count(*) OVER product AS times_recommended
    FROM ({FLATTEN_RECOMMENDATIONS}) JOIN reco_documents USING (sale_id) WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY row_number() OVER (product ORDER BY created_at DESC, sale_id, entry_position) = 1)
SELECT row_number() OVER (ORDER BY times_recommended DESC, product_id)::int AS count_rank, *
FROM firsts QUALIFY count_rank <= 20"""

UNSERVED_SALES = """
SELECT sale_id, coalesce(len(basket_products), 0)::int AS basket_size,
       CASE WHEN basket_size = 0 THEN 'empty_basket' ELSE 'no_neighbors' END AS reason
FROM reco_documents WHERE coalesce(len(recommendations), 0) = 0"""

RECOMMENDED_SALE_CONTEXT = f"""
SELECT sale_id, coalesce(d.customer_id, s.customer_id) AS customer_id,
       coalesce(nullif({trim_sql("concat(first_name, ' ', last_name)")}, ''),
                'Cliente #' || coalesce(d.customer_id, s.customer_id), 'N/A') AS customer_name,
       coalesce(email, 'N/A') AS email, coalesce(store_id, 'N/A') AS store_id,
       coalesce(payment_type, 'N/A') AS payment_type,
       coalesce(total_amount, 0)::decimal(18,2) AS total_amount,
       coalesce(items_count, len(basket_products), 0) AS items_count
FROM reco_documents d LEFT JOIN erp_sales s USING (sale_id)
LEFT JOIN erp_customers c ON c.customer_id = coalesce(d.customer_id, s.customer_id)"""

RECOMMENDED_BASKET_DETAIL = f"""
WITH lines AS (
    SELECT sale_id, line_n, product_id, net_amount, coalesce({_finite_or_null_sql("quantity")}, 1) AS quantity,
           coalesce(unit_price, 0)::decimal(18,2) AS unit_price
    FROM erp_sales_items SEMI JOIN reco_documents USING (sale_id)),
detail AS (
    SELECT sale_id, line_n, 'lines' AS origin, product_id, quantity, unit_price,
           coalesce(net_amount, round(unit_price * quantity::varchar::decimal(28,16), 2))
               ::decimal(18,2) AS subtotal,
           coalesce(sum(net_amount) OVER (PARTITION BY sale_id), 0)::decimal(28,2) AS cart_total
    FROM lines
    UNION ALL
    SELECT sale_id, generate_subscripts(basket_products, 1)::int, 'basket', unnest(basket_products),
           NULL, NULL, NULL, NULL
    FROM reco_documents ANTI JOIN lines USING (sale_id))
SELECT sale_id, line_n, origin, product_id, coalesce(name, 'Producto #' || product_id) AS product_name,
       coalesce(category, 'Sin categoría') AS category, quantity, detail.unit_price, subtotal,
       cart_total
FROM detail LEFT JOIN erp_products USING (product_id)"""

LATEST_RECOMMENDATIONS = """
SELECT row_number() OVER (ORDER BY d.created_at DESC NULLS LAST, sale_id)::int AS list_position,
       sale_id, customer_id, coalesce(d.created_at, sale_timestamp) AS created_at,
       coalesce(len(recommendations), 0)::int AS entry_count
FROM reco_documents d QUALIFY list_position <= 50"""

LATEST_RECOMMENDATION_STATS = f"""
WITH {_ENTRIES_CTE}
SELECT count(DISTINCT sale_id) AS document_count, count(entry_position) AS entry_count,
       count(DISTINCT product_id) AS distinct_products, avg(score) AS avg_score,
       max(score) AS max_score, min(score) AS min_score
FROM ({LATEST_RECOMMENDATIONS}) LEFT JOIN entries USING (sale_id)"""

OFFER_OUTCOMES = f"""
WITH {_ENTRIES_CTE},
offers AS (
    SELECT entries.*, coalesce(entries.customer_id, erp_sales.customer_id) AS buyer
    FROM entries LEFT JOIN erp_sales USING (sale_id)
    WHERE product_id IS NOT NULL AND sale_timestamp IS NOT NULL AND buyer IS NOT NULL)
SELECT sale_id, entry_position, product_id, algo, sale_timestamp, EXISTS (
    FROM erp_sales s JOIN erp_sales_items i USING (sale_id)
    WHERE s.customer_id = o.buyer AND i.product_id = o.product_id AND s.sale_id <> o.sale_id
      AND sale_datetime > sale_timestamp AND sale_datetime <= sale_timestamp + INTERVAL 720 HOURS
) AS converted
FROM offers o"""

RECOMMENDATION_CONVERSION = f"""
SELECT algo, entry_position, count(*) AS offers, count(*) FILTER (converted) AS conversions,
       avg(converted::int) AS conversion_rate
FROM ({OFFER_OUTCOMES}) GROUP BY 1, 2"""
