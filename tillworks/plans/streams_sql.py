"""DuckDB SQL that computes the final states of `plans.streams` from all messages in a single batch."""

from tillworks.plans import sales_sql
from tillworks.plans.ingestion_sql import (
    DECODED_CTES,
    VALID_SALE_EVENTS,
    parse_id_sql,
    converted,
    upsert_sql,
    parsed,
    version_history_sql,
)
from tillworks.plans.insights_sql import LATEST_RECOMMENDATIONS
from tillworks.plans.recommender_sql import MODEL_CTES, rank_recommendations_sql
from tillworks.plans.sales_sql import (
    daily_summary_sql,
    grouped_statistics_sql,
    sales_views_sql,
)
from tillworks.schemas import CUSTOMERS, ENTITIES, PRODUCTS, SALE_LINES, SALES

_ENTITY_OVERVIEWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{entity.name}' AS entity, {entity.keys[0]} AS entity_id, {line_n} AS line_n,
       outcome = 'inserted' AS is_new, {label}::varchar AS label, {ref_id}::bigint AS ref_id,
       {amount}::decimal(18,2) AS amount,
       {" + ".join(f"({name} IS NULL)::int" for name in entity.columns)} AS null_columns
FROM ({upsert_sql(entity)})"""
    for entity, line_n, label, ref_id, amount in (
        (PRODUCTS, "0", "name", "NULL", "unit_price"),
        (CUSTOMERS, "0", "email", "NULL", "NULL"),
        (SALES, "0", "store_id", "customer_id", "total_amount"),
        (SALE_LINES, "line_n", "NULL", "product_id", "net_amount"),
    )
)

INGEST_ENTITY_STREAM = f"WITH {DECODED_CTES} {_ENTITY_OVERVIEWS_SQL}"

_DOCUMENT_LIST_CTES = f"""
{rank_recommendations_sql("final_lines")},
baskets AS (
    SELECT sale_id, list(product_id ORDER BY line_n) AS basket
    FROM final_lines WHERE product_id IS NOT NULL GROUP BY 1),
picks AS (
    SELECT sale_id, list(product_id ORDER BY ranking) AS picked, max(score) AS top_score
    FROM ranked GROUP BY 1)"""

_MESSAGE_RECENCY_RANK = "row_number() OVER (PARTITION BY sale_id ORDER BY msg_offset DESC, msg_partition DESC)"

# Omits `created_at` because it is a processing-time timestamp.
STREAMED_DOCUMENTS = f"""
WITH {DECODED_CTES}, {MODEL_CTES},
events AS (FROM ({VALID_SALE_EVENTS}) QUALIFY {_MESSAGE_RECENCY_RANK} = 1),
final_lines AS (FROM ({upsert_sql(SALE_LINES)}) SEMI JOIN events USING (sale_id)),
{_DOCUMENT_LIST_CTES}
SELECT sale_id, customer_id, sale_timestamp, basket AS basket_products,
       coalesce(picked, []) AS recommended_products, top_score, 'itemcf_cosine_v1' AS algo
FROM events JOIN baskets USING (sale_id) LEFT JOIN picks USING (sale_id)"""

_ARRIVALS_CTE = """
arrivals AS (
    SELECT sale_id, line_n, min(sent) AS arrived
    FROM (SELECT sale_id, line_n, -(2 ^ 62)::bigint AS sent FROM erp_sales_items
          UNION ALL
          SELECT entity_id, line_n, epoch_us(msg_time) FROM accepted WHERE topic = 'erp.sales_items')
    GROUP BY 1, 2)"""

_MATCH_OUTCOME_CTES = f"""
{_ARRIVALS_CTE},
looks AS (
    SELECT msg_partition, msg_offset, sale_id, epoch_us(msg_time) AS sent,
           count(*) FILTER (arrived <= epoch_us(msg_time)) AS at_first,
           count(*) FILTER (arrived <= epoch_us(msg_time) + 300000) AS at_retry
    FROM ({VALID_SALE_EVENTS}) LEFT JOIN arrivals USING (sale_id) GROUP BY ALL),
verdicts AS (
    SELECT *,
           CASE WHEN at_first > 0 THEN 'ready' WHEN at_retry > 0 THEN 'retried' ELSE 'expired'
           END AS outcome,
           CASE WHEN at_first > 0 THEN at_first ELSE at_retry END AS lines_seen,
           CASE WHEN at_first > 0 THEN sent ELSE sent + 300000 END AS decided
    FROM looks)"""

LATE_LINES_RETRY = f"""
WITH {DECODED_CTES}, {_MATCH_OUTCOME_CTES}
SELECT msg_partition, msg_offset, sale_id, outcome, lines_seen FROM verdicts"""

RECOMMEND_WHILE_INGESTING = f"""
WITH {DECODED_CTES}, {MODEL_CTES}, {_MATCH_OUTCOME_CTES},
deciding AS (FROM verdicts WHERE outcome <> 'expired' QUALIFY {_MESSAGE_RECENCY_RANK} = 1),
versions AS (
    SELECT sale_id, line_n, product_id, NULL::bigint AS at_offset, NULL::int AS at_partition
    FROM erp_sales_items SEMI JOIN deciding USING (sale_id)
    UNION ALL
    SELECT sale_id, line_n, {converted("(body ->> 'product_id')", "bigint")}, m.msg_offset,
           m.msg_partition
    FROM accepted m JOIN deciding ON sale_id = entity_id AND epoch_us(msg_time) <= decided
    WHERE topic = 'erp.sales_items' AND json_exists(body, '$.product_id')),
final_lines AS (
    SELECT DISTINCT ON (sale_id, line_n) * FROM versions
    ORDER BY at_offset DESC NULLS LAST, at_partition DESC),
{_DOCUMENT_LIST_CTES}
SELECT sale_id, outcome, lines_seen, coalesce(basket, []) AS basket_products,
       coalesce(picked, []) AS recommended_products
FROM deciding LEFT JOIN baskets USING (sale_id) LEFT JOIN picks USING (sale_id)"""

STREAM_COMPLETE_BASKETS = f"""
WITH {DECODED_CTES}, {_ARRIVALS_CTE},
headers AS (
    SELECT DISTINCT ON (entity_id) entity_id AS sale_id, msg_time AS header_time,
           {converted("(body ->> 'items_count')", "bigint")} AS expected_lines
    FROM accepted WHERE topic = 'erp.sales' AND expected_lines >= 1
    ORDER BY msg_time, msg_partition, msg_offset),
times AS (SELECT sale_id, list(arrived ORDER BY arrived) AS arrived FROM arrivals GROUP BY 1)
SELECT sale_id, expected_lines, coalesce(len(arrived), 0) AS received_lines, header_time,
       CASE WHEN len(arrived) >= expected_lines
            THEN make_timestamptz(greatest(arrived[expected_lines], epoch_us(header_time)))
       END AS completed_at
FROM headers LEFT JOIN times USING (sale_id)"""

STREAM_DAILY_SUMMARY = f"""
WITH {DECODED_CTES}, final_sales AS ({upsert_sql(SALES)}) {daily_summary_sql("final_sales")}"""

STREAM_HOURLY_STORE_REVENUE = f"""
WITH {DECODED_CTES},
firsts AS (
    SELECT DISTINCT ON (entity_id) msg_time, body ->> 'store_id' AS store_id,
           {converted("(body ->> 'sale_datetime')", "timestamp_ntz")} AS sold_at,
           {converted("(body ->> 'total_amount')", "decimal(18,2)")} AS amount
    FROM accepted WHERE topic = 'erp.sales' AND store_id IS NOT NULL AND sold_at IS NOT NULL
    ORDER BY msg_offset, msg_partition)
SELECT date_trunc('hour', sold_at) AS window_start, store_id, count(*) AS orders,
       coalesce(sum(amount), 0)::decimal(28,2) AS revenue,
       count(*) FILTER (epoch_us(msg_time) - epoch_us(sold_at) > 3600000000) AS late_orders
FROM firsts GROUP BY 1, 2"""

STREAM_COOCCURRENCE = f"""
WITH {DECODED_CTES}, items AS (SELECT DISTINCT sale_id, product_id FROM ({upsert_sql(SALE_LINES)}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id <= b.product_id GROUP BY 1, 2"""

# Exact counts used to validate the best-seller estimates.
DELIVERED_LINES_PER_PRODUCT = f"""
WITH {DECODED_CTES}
SELECT {converted("(body ->> 'product_id')", "bigint")} AS product_id, count(*) AS lines
FROM delivered WHERE topic = 'erp.sales_items' AND status = 'accepted' AND product_id IS NOT NULL
GROUP BY 1"""

LIVE_SALES_VIEWS = f"""
WITH {DECODED_CTES},
latest AS (
    SELECT final.* FROM ({upsert_sql(SALES)}) final
    LEFT JOIN (SELECT sale_id, ingest_seq FROM erp_sales) USING (sale_id)
    LEFT JOIN (SELECT entity_id AS sale_id, min(epoch_us(msg_time)) AS first_sent
               FROM accepted WHERE topic = 'erp.sales' GROUP BY 1) USING (sale_id)
    ORDER BY ingest_seq IS NULL DESC, coalesce(ingest_seq, first_sent) DESC, sale_id LIMIT 5000)
{sales_views_sql("latest")}"""

_PUBLISHED_CTE = f"""
published AS MATERIALIZED (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, body FROM {parsed("reco_messages")}
    WHERE topic = 'erp.recommendations'
      AND (json_exists(body, '$.sale_id') OR json_exists(body, '$.recommendations')))"""

RECOMMENDATION_FEED = f"""
WITH {_PUBLISHED_CTE},
documents AS (
    SELECT 'topic' AS origin, {parse_id_sql("(body ->> 'sale_id')")} AS sale_id, msg_time, msg_partition,
           msg_offset, coalesce(json_array_length(body -> 'recommendations'), 0)::int AS entry_count
    FROM published
    UNION ALL BY NAME SELECT 'stored' AS origin, * FROM ({LATEST_RECOMMENDATIONS}))
SELECT row_number() OVER (ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC,
                                   list_position)::int AS feed_position,
       origin, sale_id, entry_count, msg_time, (SELECT count(*) FROM published) AS total_received
FROM documents QUALIFY feed_position <= 50"""

STREAM_RECOMMENDATION_COUNTS = f"""
WITH {_PUBLISHED_CTE},
entries AS (SELECT msg_time, unnest(json_extract(body, '$.recommendations[*]')) AS e FROM published),
scored AS (
    SELECT msg_time, {parse_id_sql("(e -> 'product_id')::varchar")} AS product_id,
           coalesce({converted("(e -> 'relevancia')::varchar", "double")},
                    {converted("(e -> 'score')::varchar", "double")}, 0) AS score
    FROM entries)
SELECT product_id, count(*) AS times_recommended, avg(score) AS avg_score, max(score) AS max_score,
       max(msg_time) AS last_published
FROM scored WHERE product_id IS NOT NULL GROUP BY 1"""

_PUBLISHED_LABEL_COLUMNS = ", ".join(
    f"if(json_type(e -> '{name}') = 'VARCHAR', e ->> '{name}', NULL) AS {name}"
    for name in ("product_name", "name", "category")
)

LIVE_FEED_ANALYSIS = f"""
WITH {_PUBLISHED_CTE},
documents AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, created_at DESC, sale_id)
                  AS place
    FROM (FROM published UNION ALL BY NAME FROM reco_documents)),
scoped AS (SELECT *, unnest(if(place <= 50, ['feed', 'all'], ['all'])) AS scope FROM documents),
fields AS (
    SELECT scope, place, position, {parse_id_sql("(e -> 'product_id')::varchar")} AS product_id, {_PUBLISHED_LABEL_COLUMNS},
           [{converted("(e -> 'relevancia')::varchar", "double")},
            {converted("(e -> 'score')::varchar", "double")}] AS scores
    FROM (SELECT scope, place, unnest(sent) AS e, generate_subscripts(sent, 1) AS position
          FROM (SELECT *, json_extract(body, '$.recommendations[*]') AS sent FROM scoped))
    UNION ALL
    SELECT scope, place, position, e.product_id, e.product_name, e.name, e.category, [e.relevancia, e.score]
    FROM (SELECT *, unnest(recommendations) AS e, generate_subscripts(recommendations, 1) AS position FROM scoped)),
entries AS MATERIALIZED (
    SELECT *, coalesce([each FOR each IN scores IF isfinite(each)][1], 0) AS score,
           coalesce(nullif(product_name, ''), nullif(name, '')) AS own_name
    FROM fields),
figures AS (
    SELECT scope, 'figures' AS view_name, 1 AS row_position, count(score) AS entry_count,
           count(DISTINCT place) AS document_count, count(DISTINCT product_id) AS distinct_products,
           avg(score) AS avg_score, min(score) AS low_score, max(score) AS high_score
    FROM scoped LEFT JOIN entries USING (scope, place) GROUP BY 1),
bins AS (
    SELECT scope, unnest(range(1, 21))::int AS bin, low_score AS low, (high_score - low_score) / 20 AS width
    FROM figures WHERE entry_count > 0),
leaders AS (
    SELECT *, count(*) OVER product AS entry_count FROM entries WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY scope, product_id)
    QUALIFY row_number() OVER (product ORDER BY place, position) = 1)
FROM figures
UNION ALL BY NAME
SELECT scope, 'histogram' AS view_name, bin AS row_position,
       count(*) FILTER (bin = least(coalesce(floor((score - low) / nullif(width, 0) + 1e-9), 0) + 1, 20))
           AS entry_count,
       low + (bin - 1) * width AS low_score, low + bin * width AS high_score
FROM bins JOIN entries USING (scope) GROUP BY scope, bin, low, width
UNION ALL BY NAME
SELECT scope, 'top' AS view_name, entry_count, product_id,
       row_number() OVER (PARTITION BY scope ORDER BY entry_count DESC, product_id)::int AS row_position,
       coalesce(own_name, p.name, 'Producto #' || product_id) AS product_name,
       coalesce(nullif(leaders.category, ''), if(own_name IS NULL, p.category, NULL), 'Sin categoría') AS category
FROM leaders LEFT JOIN erp_products p USING (product_id) QUALIFY row_position <= 20"""

DIMENSION_HISTORY = f"""
WITH {DECODED_CTES}
SELECT entity, entity_id, version, valid_from, valid_to, changed_columns, category, unit_price, stock, segment, city
FROM (({version_history_sql(PRODUCTS)}) UNION ALL BY NAME ({version_history_sql(CUSTOMERS)}))"""

REPAIR_LATE_RECOMMENDATIONS = f"""
SELECT sale_id,
       CASE WHEN late.sale_id IS NULL THEN 'rejected' WHEN sent.sale_id IS NULL THEN 'recovered'
            WHEN late.recommended_products <> sent.recommended_products THEN 'revised' ELSE 'kept' END AS outcome,
       coalesce(late.basket_products, []) AS basket_products,
       coalesce(late.recommended_products, []) AS recommended_products,
       sent.recommended_products AS unrepaired_products,
       coalesce(len(list_intersect(sent.recommended_products, late.basket_products)), 0)::int AS already_bought
FROM (SELECT DISTINCT sale_id FROM ({VALID_SALE_EVENTS}))
LEFT JOIN ({STREAMED_DOCUMENTS}) late USING (sale_id)
LEFT JOIN ({RECOMMEND_WHILE_INGESTING}) sent USING (sale_id)"""


def after_ingestion_sql(query: str) -> str:
    """Wrap a query so that it reads the entity tables after all messages have been applied."""
    upsert_ctes = ", ".join(
        f"final_{entity.name} AS MATERIALIZED ({upsert_sql(entity)})"
        for entity in ENTITIES
    )
    alias_ctes = ", ".join(
        f"{entity.table} AS (FROM final_{entity.name})" for entity in ENTITIES
    )
    return f"WITH {DECODED_CTES}, {upsert_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


MAINTAIN_MARTS = after_ingestion_sql(
    f"""
SELECT mart, sale_date, store_id, product_id, customer_id, category, subcategory,
       coalesce(revenue_rank, spend_rank) AS mart_rank, coalesce(total_sales, total_spent) AS total_sales,
       total_revenue, total_orders, total_items, total_quantity, avg_order_value,
       coalesce(total_customers, unique_customers, stores_visited) AS distinct_count, first_purchase, last_purchase
FROM (SELECT 'daily_sales_summary' AS mart, * FROM ({sales_sql.DAILY_SALES_SUMMARY})
      UNION ALL BY NAME SELECT 'store_analysis' AS mart, * FROM ({sales_sql.STORE_ANALYSIS})
      UNION ALL BY NAME SELECT 'top_products' AS mart, * FROM ({sales_sql.TOP_PRODUCTS})
      UNION ALL BY NAME SELECT 'customer_analysis' AS mart, * FROM ({sales_sql.CUSTOMER_ANALYSIS})
      UNION ALL BY NAME SELECT 'category_analysis' AS mart, * FROM ({sales_sql.CATEGORY_ANALYSIS}))"""
)

MAINTAIN_SIMILARITY_MODEL = after_ingestion_sql(f"""
WITH {MODEL_CTES}
SELECT m.product_id, neighbor_id, points / 1e9 AS similarity, neighbor_rank, s.support, p.weight AS pair_weight
FROM model m JOIN support s USING (product_id) JOIN pairs p ON p.product_id = m.product_id AND other_id = neighbor_id
""")

_STORE_ROLLUP_COLUMNS = (
    "* REPLACE (unnest(if(store_id IS NULL, [NULL], [NULL, store_id])) AS store_id)"
)
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in SALES.columns)

MAINTAIN_SALES_PROFILE = after_ingestion_sql(f"""
SELECT figures.* REPLACE (if(abs(skew) <= 1e-9, 0, skew) AS skew,
                          if(abs(excess_kurtosis) <= 1e-9, 0, excess_kurtosis) AS excess_kurtosis),
       sale_count, complete_sales
FROM ({grouped_statistics_sql("store_id, column_name", f"(SELECT {_STORE_ROLLUP_COLUMNS} FROM cells)")}) figures
JOIN (SELECT store_id, count(*) AS sale_count, count(*) FILTER (is_complete) AS complete_sales
      FROM (SELECT {_STORE_ROLLUP_COLUMNS} FROM (SELECT *, {_IS_COMPLETE} AS is_complete FROM erp_sales)) GROUP BY 1) sizes
ON figures.store_id IS NOT DISTINCT FROM sizes.store_id""")

LOOKUP_SALE_RECORDS = after_ingestion_sql(f"""
WITH {_PUBLISHED_CTE},
wanted AS (
    SELECT {parse_id_sql("(body ->> 'sale_id')")} AS sale_id, count(*) AS requests
    FROM published WHERE sale_id IS NOT NULL GROUP BY 1),
lists AS (
    SELECT sale_id, list(line_n ORDER BY line_n) AS numbers, list(product_id ORDER BY line_n) AS ids,
           list(name ORDER BY line_n) AS names, list(net_amount ORDER BY line_n) AS amounts
    FROM erp_sales_items LEFT JOIN erp_products USING (product_id) GROUP BY 1)
SELECT wanted.sale_id, requests, s.sale_id IS NOT NULL AS has_header, sale_datetime, s.customer_id, store_id,
       payment_type, total_amount, email, coalesce(numbers, []) AS line_numbers, coalesce(ids, []) AS product_ids,
       coalesce(names, []) AS product_names, coalesce(amounts, []) AS net_amounts
FROM wanted LEFT JOIN erp_sales s USING (sale_id) LEFT JOIN erp_customers USING (customer_id)
LEFT JOIN lists USING (sale_id)""")
