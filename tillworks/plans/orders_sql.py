"""DuckDB SQL equivalents of the queries in `plans.orders`."""

from tillworks.plans.ingestion_sql import converted
from tillworks.plans.recommender_sql import (
    similarity_model_sql,
    rank_recommendations_sql,
)
from tillworks.plans.sales_sql import rounded_quotient_sql

WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _hash_to_range_sql(key: str, attribute: str, low: int, high: int) -> str:
    digest = f"md5('42:{attribute}:' || {key})"
    return f"({low} + ('0x' || left({digest}, 15))::bigint % {high - low + 1})"


def _first_row_per_code_sql(natural_key: str, surrogate_key: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY row_id) AS {surrogate_key}, *
    FROM priced WHERE row_id IN (SELECT min(row_id) FROM priced GROUP BY {natural_key})"""


_ORDER_LINE_CTES = rf"""
cells AS (
    SELECT row_id, coalesce({trim_sql("COLUMNS(* EXCLUDE (row_id))")}, '') FROM order_extract),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{{4}}')
                  AND order_date NOT LIKE '%/0000'
             THEN try_strptime(order_date, '%m/%d/%Y')::date END AS order_date,
        {converted("sales_amount", "decimal(18,4)")} AS sales_amount,
        {converted("quantity", "int")} AS quantity,
        {converted("discount", "decimal(5,4)")} AS discount)
    FROM cells),
validated AS MATERIALIZED (
    SELECT *, CASE WHEN order_code = '' OR customer_code = '' OR product_code = '' THEN 'missing_key'
                   WHEN order_date IS NULL THEN 'bad_date'
                   WHEN sales_amount IS NULL OR quantity IS NULL OR discount IS NULL THEN 'bad_number'
                   WHEN discount = 1 THEN 'full_discount' ELSE 'valid' END AS status
    FROM typed),
priced AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY row_id)::int AS line_n,
           CASE WHEN quantity = 0 THEN 0
                ELSE {rounded_quotient_sql("sales_amount", "quantity * (1 - greatest(discount, 0))")}
           END::decimal(18,2) AS unit_price,
           (unit_price::decimal(28,2) * quantity)::decimal(18,2) AS gross_amount,
           round(gross_amount::decimal(28,2) * discount, 2)::decimal(18,2) AS line_discount,
           (gross_amount - line_discount)::decimal(18,2) AS net_amount
    FROM validated WHERE status = 'valid'),
products AS ({_first_row_per_code_sql("product_code", "product_id")}),
customers AS ({_first_row_per_code_sql("customer_code", "customer_id")}),
sales AS MATERIALIZED (
    SELECT sale_id, head.order_code, head.order_date AS sale_date,
           head.order_date + to_seconds({_hash_to_range_sql("head.order_code", "time", 28800, 75599)})
               AS sale_datetime,
           customer_id, 'STORE-' || upper(left(head.region_name, 2)) AS store_id,
           CASE WHEN head.ship_mode = 'Standard Class' THEN 'Efectivo'
                WHEN head.ship_mode IN ('First Class', 'Second Class') THEN 'Tarjeta'
                WHEN head.ship_mode = 'Same Day' THEN 'QR' ELSE 'Transferencia' END AS payment_type,
           items_count, gross::decimal(18,2) AS gross_amount,
           round(net * 0.01, 2)::decimal(18,2) AS discount_header,
           round((net - discount_header) * 0.13, 2)::decimal(18,2) AS tax,
           (net - discount_header + tax)::decimal(18,2) AS total_amount
    FROM ({_first_row_per_code_sql("order_code", "sale_id")}) head
    JOIN (SELECT order_code, count(*) AS items_count, sum(gross_amount) AS gross,
                 sum(net_amount) AS net FROM priced GROUP BY 1) USING (order_code)
    JOIN customers USING (customer_code)),
sale_lines AS (
    SELECT sale_id, priced.line_n, product_id, priced.quantity, priced.unit_price, priced.net_amount
    FROM priced JOIN sales USING (order_code) JOIN products USING (product_code))"""

VALIDATE_ORDER_LINES = f"""
WITH {_ORDER_LINE_CTES} SELECT row_id, status, order_date, sales_amount, quantity, discount FROM validated"""

PRICE_ORDER_LINES = f"""
WITH {_ORDER_LINE_CTES}
SELECT row_id, order_code, line_n, product_code, quantity, unit_price, gross_amount, line_discount,
       net_amount
FROM priced"""

EXTRACT_PRODUCTS = f"""
WITH {_ORDER_LINE_CTES}
SELECT product_id, product_code, product_name AS name, category, subcategory, unit_price,
       round(unit_price::decimal(28,2) * 0.7, 2)::decimal(18,2) AS unit_cost,
       'SUP-' || upper(left(category, 3)) AS supplier_code,
       {_hash_to_range_sql("product_code", "stock", 50, 500)}::int AS stock, order_date AS created_at, 1 AS active
FROM products"""

EXTRACT_CUSTOMERS = f"""
WITH {_ORDER_LINE_CTES},
named AS (SELECT *, regexp_split_to_array(customer_name, '{WHITESPACE_PATTERN}+') AS words FROM customers)
SELECT customer_id, customer_code, coalesce(nullif(words[1], ''), 'Unknown') AS first_name,
       coalesce(array_to_string(words[2:], ' '), '') AS last_name, city, state, country, segment,
       first_order_date
FROM named
JOIN (SELECT customer_code, min(order_date) AS first_order_date FROM priced GROUP BY 1)
USING (customer_code)"""

EXTRACT_SALES = f"WITH {_ORDER_LINE_CTES} FROM sales"

NORMALIZE_ORDERS = f"""
WITH {_ORDER_LINE_CTES}
SELECT sale_lines.*, customer_id, sale_date, store_id, payment_type, items_count, total_amount
FROM sale_lines JOIN sales USING (sale_id)"""

EXTRACT_TO_RECOMMENDATIONS = f"""
WITH {_ORDER_LINE_CTES}, {similarity_model_sql("sale_lines", "sales")}, {rank_recommendations_sql("sale_lines")}
SELECT sale_id, ranking, sales.order_code, customer_id, product_id, product_code, score
FROM ranked JOIN sales USING (sale_id) JOIN products USING (product_id)"""

BACKFILL_CUSTOMER_ATTRIBUTES = f"""
WITH dated AS (
    SELECT *, CASE WHEN email IS NULL
                   THEN replace(lower(concat(first_name, '.', last_name)), ' ', '')
                        || right(customer_id::varchar, 2) END AS filled_email_user
    FROM erp_customers
    LEFT JOIN (SELECT customer_id, min(sale_datetime)::date AS first_order_date
               FROM erp_sales GROUP BY 1) USING (customer_id))
SELECT customer_id,
       coalesce(d.email, filled_email_user || '@'
                || ['mail', 'post', 'inbox', 'letters'][{_hash_to_range_sql("customer_id", "domain", 1, 4)}]
                || '.example') AS email,
       coalesce(d.phone, '+1' || {_hash_to_range_sql("customer_id", "phone", 2 * 10**9, 10**10 - 1)}) AS phone,
       coalesce(d.age, {_hash_to_range_sql("customer_id", "age", 25, 65)})::int AS age,
       coalesce(d.registration_date,
                first_order_date - {_hash_to_range_sql("customer_id", "registration", 30, 365)}::int,
                DATE '2020-01-01') AS registration_date,
       first_order_date, filled_email_user,
       (d.email IS NULL)::int + (d.phone IS NULL)::int + (d.age IS NULL)::int
           + (d.registration_date IS NULL)::int AS filled_columns
FROM dated d"""
