"""DuckDB SQL equivalents of the queries in `plans.sales`."""

from tillworks.plans.ingestion_sql import DECODED_CTES, upsert_sql, version_history_sql
from tillworks.schemas import PRODUCTS, SALE_LINES, SALES


def daily_summary_sql(sales: str) -> str:
    return f"""
SELECT sale_datetime::date AS sale_date,
       coalesce(sum(total_amount), 0)::decimal(28,2) AS total_sales,
       count(*) AS total_orders,
       avg(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS total_customers,
       coalesce(sum(items_count), 0)::bigint AS total_items
FROM {sales} GROUP BY 1"""


def sales_views_sql(sales: str) -> str:
    return f"""
SELECT view_name, bucket, count(*) AS orders, count(total_amount) AS priced_orders,
       coalesce(sum(total_amount), 0)::decimal(28,2) AS revenue,
       coalesce(sum(items_count), 0)::bigint AS total_items, avg(total_amount) AS avg_order_value
FROM (SELECT *, unnest(['total', 'day', 'hour_store', 'store', 'payment', 'weekday']) AS view_name,
             unnest(['all', strftime(sale_datetime, '%Y-%m-%d'),
                     strftime(sale_datetime, '%H ') || store_id, store_id, payment_type,
                     dayname(sale_datetime)]) AS bucket
      FROM {sales})
WHERE bucket IS NOT NULL GROUP BY 1, 2"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build SQL for an exact division rounded to two decimal places.

    Operands may have up to four decimal places. Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend, divisor = (
        f"(({operand})::decimal(32,4) * 10000)::hugeint"
        for operand in (numerator, denominator)
    )
    hundredths = (
        f"(200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"try_cast((sign({dividend}) * sign({divisor}) * ({hundredths}))::decimal(34,0) * 0.01 AS decimal(18,2))"


DAILY_SALES_SUMMARY = daily_summary_sql("erp_sales")

STORE_ANALYSIS = """
SELECT store_id,
       coalesce(sum(total_amount), 0)::decimal(28,2) AS total_sales,
       count(*) AS total_orders,
       avg(total_amount) AS avg_order_value,
       coalesce(sum(items_count), 0)::bigint AS total_items,
       count(DISTINCT customer_id) AS unique_customers
FROM erp_sales GROUP BY 1"""

_SOLD = """
sold AS (
    SELECT sale_id, customer_id, product_id, CASE WHEN isfinite(quantity) THEN quantity END AS units,
           (units * unit_price)::decimal(38,10) AS revenue
    FROM erp_sales_items JOIN erp_sales USING (sale_id))"""

TOP_PRODUCTS = f"""
WITH {_SOLD},
totals AS (
    SELECT product_id, coalesce(sum(units), 0) AS total_quantity,
           coalesce(sum(revenue), 0)::double AS total_revenue, count(DISTINCT sale_id) AS total_orders
    FROM sold GROUP BY 1)
SELECT row_number() OVER (ORDER BY round(total_revenue, 4) DESC, product_id)::int AS revenue_rank, *
FROM totals QUALIFY revenue_rank <= 50"""

CUSTOMER_ANALYSIS = """
WITH totals AS (
    SELECT customer_id, coalesce(sum(total_amount), 0)::decimal(28,2) AS total_spent,
           count(*) AS total_orders, avg(total_amount) AS avg_order_value,
           min(sale_datetime) AS first_purchase, max(sale_datetime) AS last_purchase,
           count(DISTINCT store_id) AS stores_visited
    FROM erp_sales GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id)::int AS spend_rank, *
FROM totals QUALIFY spend_rank <= 100"""

CATEGORY_ANALYSIS = f"""
WITH {_SOLD}
SELECT category, subcategory, coalesce(sum(revenue), 0)::double AS total_revenue,
       coalesce(sum(units), 0) AS total_quantity, count(DISTINCT sale_id) AS total_orders
FROM sold JOIN erp_products USING (product_id) GROUP BY 1, 2"""

SEGMENT_CATEGORY_SALES = f"""
WITH {_SOLD}
SELECT segment, category, coalesce(sum(revenue), 0)::double AS total_revenue,
       count(DISTINCT sale_id) AS total_orders, count(DISTINCT sold.customer_id) AS buyers
FROM sold JOIN erp_products USING (product_id) LEFT JOIN erp_customers USING (customer_id)
GROUP BY 1, 2"""

REFRESH_MARTS = " UNION ALL ".join(
    f"""
SELECT '{mart_name}' AS mart, count(*) AS row_count, coalesce(sum({amount_column}), 0)::double AS amount,
       coalesce(sum(total_orders), 0)::bigint AS orders
FROM ({query}) HAVING EXISTS (FROM erp_sales)"""
    for mart_name, amount_column, query in (
        ("daily_sales_summary", "total_sales", DAILY_SALES_SUMMARY),
        ("store_analysis", "total_sales", STORE_ANALYSIS),
        ("top_products", "total_revenue", TOP_PRODUCTS),
        ("customer_analysis", "total_spent", CUSTOMER_ANALYSIS),
        ("category_analysis", "total_revenue", CATEGORY_ANALYSIS),
    )
)

SALE_LINE_FACTS = """
SELECT sale_id, line_n, date_trunc('month', sale_datetime)::date AS month_start, sale_datetime,
       customer_id, store_id, payment_type, product_id, category, subcategory, quantity,
       line.unit_price, net_amount
FROM erp_sales_items line JOIN erp_sales USING (sale_id) JOIN erp_products USING (product_id)"""

HISTORICAL_REPORT = f"""
WITH selections AS (
    SELECT DISTINCT daily.*, CASE WHEN by_year THEN year(sale_date)::int END AS sale_year,
           CASE WHEN by_month THEN month(sale_date)::int END AS sale_month
    FROM ({DAILY_SALES_SUMMARY}) daily, unnest([true, false]) y(by_year),
         unnest([true, false]) m(by_month))
SELECT sale_year, sale_month, count(*) AS days, sum(total_sales)::decimal(28,2) AS total_sales,
       sum(total_orders)::bigint AS total_orders, avg(avg_order_value) AS avg_daily_order_value,
       sum(total_customers)::bigint AS customer_days
FROM selections GROUP BY 1, 2"""

MONTHLY_SALES_BY_STORE = """
SELECT year(sale_datetime)::int AS sale_year, month(sale_datetime)::int AS sale_month, store_id,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(sale_datetime)] AS month_name,
       coalesce(sum(total_amount), 0)::decimal(28,2) AS total_sales
FROM erp_sales GROUP BY 1, 2, 3, 4"""

QUARTERLY_SALES = """
WITH quarters AS (
    SELECT 'Q' || quarter(sale_datetime) AS quarter_name,
           coalesce(sum(total_amount), 0)::decimal(28,2) AS total_sales
    FROM erp_sales WHERE sale_datetime IS NOT NULL GROUP BY 1)
SELECT *, 100 * total_sales::double / nullif(sum(total_sales) OVER (), 0) AS share_percentage
FROM quarters"""

STORE_METRIC_MATRIX = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, store_id, {metric}::double AS cell_value FROM ({STORE_ANALYSIS})"
    for metric in ("total_sales", "total_orders", "avg_order_value")
)

TOP_STORES = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC, store_id)::int AS sales_rank, store_id,
       total_sales, total_orders, avg_order_value
FROM ({STORE_ANALYSIS}) QUALIFY sales_rank <= 10"""

DESCRIBE_DAILY_SUMMARY = f"""
WITH cells AS (
    SELECT unnest(['total_sales', 'total_orders', 'avg_order_value', 'total_customers',
                   'total_items', 'sale_year', 'sale_month', 'sale_quarter']) AS column_name,
           unnest([total_sales::double, total_orders, avg_order_value, total_customers, total_items,
                   year(sale_date), month(sale_date), quarter(sale_date)]) AS x
    FROM (SELECT 1) LEFT JOIN ({DAILY_SALES_SUMMARY}) ON true)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY 1"""

EXPORT_DAILY_SUMMARY = f"""
SELECT *, year(sale_date)::int AS sale_year, month(sale_date)::int AS sale_month,
       monthname(sale_date) AS month_name, quarter(sale_date)::int AS sale_quarter
FROM ({DAILY_SALES_SUMMARY}) WHERE month(sale_date) = 12"""

EXPORT_FILTERED_SALES = """
SELECT * EXCLUDE (ingest_seq), sale_datetime::date AS sale_date,
       hour(sale_datetime)::int AS sale_hour, dayname(sale_datetime) AS weekday_name,
       month(sale_datetime)::int AS sale_month, year(sale_datetime)::int AS sale_year
FROM erp_sales
WHERE sale_datetime::date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND store_id = 'STORE-WE' AND payment_type = 'Tarjeta'"""

SALES_KPIS = """
WITH selections AS (
    SELECT DISTINCT sale_id, total_amount, items_count,
           CASE WHEN by_store THEN store_id END AS store_id,
           CASE WHEN by_payment THEN payment_type END AS payment_type
    FROM erp_sales, unnest([true, false]) s(by_store), unnest([true, false]) p(by_payment))
SELECT store_id, payment_type, coalesce(sum(total_amount), 0)::decimal(28,2) AS revenue,
       count(*) AS orders, avg(total_amount) AS avg_order_value,
       coalesce(sum(items_count), 0)::bigint AS total_items
FROM selections GROUP BY 1, 2"""

SALES_BY_DAY = f"""
SELECT sale_date, total_sales AS revenue, total_orders AS orders
FROM ({DAILY_SALES_SUMMARY}) WHERE sale_date IS NOT NULL"""

SALES_BY_HOUR_STORE = """
SELECT hour(sale_datetime)::int AS sale_hour, store_id,
       coalesce(sum(total_amount), 0)::decimal(28,2) AS revenue
FROM erp_sales WHERE sale_datetime IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2"""

HOUR_STORE_PIVOT = f"""
WITH cells AS ({SALES_BY_HOUR_STORE})
SELECT sale_hour, store_id, coalesce(revenue, 0)::decimal(28,2) AS revenue
FROM (SELECT sale_hour, unnest((SELECT list(DISTINCT store_id) FROM cells)) AS store_id
      FROM (SELECT DISTINCT sale_hour FROM cells))
LEFT JOIN cells USING (sale_hour, store_id)"""

_BREAKDOWN = f"""
    coalesce(sum(total_amount), 0)::decimal(28,2) AS total_sales,
    count(total_amount) AS priced_orders,
    {rounded_quotient_sql("sum(total_amount)", "count(total_amount)")} AS avg_order_value"""

STORE_BREAKDOWN = f"""
WITH stores AS (
    SELECT store_id, {_BREAKDOWN}, coalesce(sum(items_count), 0)::bigint AS total_items
    FROM erp_sales WHERE store_id IS NOT NULL GROUP BY 1)
SELECT *, {rounded_quotient_sql("100 * total_sales", "sum(total_sales) OVER ()")} AS share_percentage
FROM stores"""

PAYMENT_BREAKDOWN = f"""
SELECT payment_type, {_BREAKDOWN} FROM erp_sales WHERE payment_type IS NOT NULL GROUP BY 1"""

WEEKDAY_BREAKDOWN = f"""
SELECT isodow(sale_datetime)::int AS weekday_number, dayname(sale_datetime) AS weekday_name,
       {_BREAKDOWN}
FROM erp_sales WHERE sale_datetime IS NOT NULL GROUP BY 1, 2"""

_MEASURE_NAMES = """['items_count', 'gross_amount', 'discount_header', 'tax', 'total_amount',
                     'sale_hour', 'sale_month', 'sale_year']"""
_SALE_CELLS = f"""
cells AS (
    FROM (SELECT sale_id, store_id, unnest({_MEASURE_NAMES}) AS column_name,
                 unnest([items_count::double, gross_amount, discount_header, tax, total_amount,
                         hour(sale_datetime), month(sale_datetime), year(sale_datetime)]) AS x
          FROM erp_sales)
    WHERE x IS NOT NULL)"""


def grouped_statistics_sql(keys: str, source: str = "cells") -> str:
    return f"""
WITH {_SALE_CELLS},
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY {keys}) AS d FROM {source}),
moments AS (
    SELECT {keys}, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, max(x) AS max_value, median(x) AS median_value,
           avg(d ^ 2) AS m2, avg(d ^ 3) AS m3, avg(d ^ 4) AS m4
    FROM centred GROUP BY ALL)
SELECT {keys}, n AS value_count, mean_value, std_dev, min_value, max_value, median_value,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0
            ELSE m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0
            ELSE ((n + 1) * (m4 / m2 ^ 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
       END AS excess_kurtosis
FROM moments"""


COLUMN_STATISTICS = grouped_statistics_sql("column_name")

CORRELATION_MATRIX = f"""
WITH {_SALE_CELLS},
measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x)
           END AS correlation
    FROM cells a JOIN cells b USING (sale_id) GROUP BY 1, 2)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (FROM unnest({_MEASURE_NAMES}) a(column_a), unnest({_MEASURE_NAMES}) b(column_b))
LEFT JOIN measured USING (column_a, column_b)"""

FILTER_DOMAINS = " UNION ALL ".join(
    f"""
SELECT '{filter_name}' AS filter_name, choice::varchar AS option_value,
       row_number() OVER (ORDER BY choice)::int AS option_position
FROM (SELECT DISTINCT {option_expr} AS choice FROM erp_sales) WHERE choice IS NOT NULL"""
    for filter_name, option_expr in (
        ("store", "store_id"),
        ("payment", "payment_type"),
        ("year", "year(sale_datetime)"),
        ("month", "month(sale_datetime)"),
        ("first_date", "min(sale_datetime)::date"),
        ("last_date", "max(sale_datetime)::date"),
    )
)

RECENT_SALES_LISTING = """
WITH latest AS (FROM erp_sales ORDER BY ingest_seq DESC, sale_id LIMIT 5000),
offered AS (
    SELECT NULL::varchar AS store_filter, * FROM latest
    UNION ALL SELECT store_id, * FROM latest WHERE store_id IS NOT NULL)
SELECT store_filter,
       row_number() OVER (PARTITION BY store_filter ORDER BY ingest_seq DESC, sale_id)::int
           AS list_position,
       sale_id, sale_datetime, store_id, payment_type, total_amount, items_count
FROM offered QUALIFY list_position <= 100"""

LATEST_SALES_VIEWS = sales_views_sql(
    "(FROM erp_sales ORDER BY ingest_seq DESC, sale_id LIMIT 5000)"
)

STORE_SALES_ALERTS = """
WITH sold AS (
    SELECT store_id, sale_datetime::date AS sale_date, sum(total_amount) AS amount
    FROM erp_sales WHERE store_id IS NOT NULL AND sale_datetime IS NOT NULL GROUP BY 1, 2),
days AS (
    SELECT store_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::date AS sale_date
    FROM (SELECT store_id, min(sale_date) AS first_day, max(max(sale_date)) OVER () AS last_day
          FROM sold GROUP BY 1)),
series AS (
    SELECT store_id, sale_date, coalesce(amount, 0)::decimal(28,2) AS revenue
    FROM days LEFT JOIN sold USING (store_id, sale_date)),
compared AS (
    SELECT today.*, avg(past.revenue) AS baseline_mean, stddev_samp(past.revenue) AS baseline_std
    FROM series today JOIN series past
      ON past.store_id = today.store_id AND today.sale_date - past.sale_date BETWEEN 1 AND 28
    GROUP BY ALL HAVING count(*) = 28 AND min(past.revenue) < max(past.revenue))
SELECT *, (revenue - baseline_mean) / baseline_std AS z_score FROM compared WHERE abs(z_score) > 3"""

COMPLETENESS_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, n AS row_count, {numeric_column_count} AS numeric_columns, whole AS complete_rows,
       ((2000 * whole + n) // nullif(2 * n, 0) * 0.1)::decimal(4,1) AS complete_percentage
FROM (SELECT (SELECT count(*) FROM {table}) AS n,
             (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL AND {not_nan_predicate}) AS whole)"""
    for table, numeric_column_count, not_nan_predicate in (
        ("erp_products", 5, "true"),
        ("erp_customers", 2, "true"),
        ("erp_sales", 7, "true"),
        ("erp_sales_items", 8, "NOT isnan(quantity)"),
    )
)

RECONCILE_SALE_TOTALS = """
WITH sums AS (
    SELECT sale_id, count(*) AS line_count,
           sum(coalesce(gross_amount, 0))::decimal(28,2) AS line_gross,
           sum(coalesce(net_amount, 0))::decimal(28,2) AS net
    FROM erp_sales_items GROUP BY 1),
checked AS (
    SELECT sale_id, line_count, line_gross,
           round((net - coalesce(discount_header, 0)) * 0.13, 2)::decimal(28,2) AS expected_tax,
           (net - coalesce(discount_header, 0) + expected_tax)::decimal(28,2) AS expected_total,
           items_count IS DISTINCT FROM line_count AS count_differs,
           gross_amount IS DISTINCT FROM line_gross AS gross_differs,
           tax IS DISTINCT FROM expected_tax AS tax_differs,
           total_amount IS DISTINCT FROM expected_total AS total_differs
    FROM erp_sales JOIN sums USING (sale_id))
FROM checked WHERE count_differs OR gross_differs OR tax_differs OR total_differs"""

AUDIT_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{problem}' AS problem, {join_key} AS entity_id, count(*) AS affected_rows
FROM {table} ANTI JOIN {referenced_table} USING ({join_key}) WHERE {join_key} IS NOT NULL GROUP BY 2"""
    for problem, table, join_key, referenced_table in (
        ("line_without_sale", "erp_sales_items", "sale_id", "erp_sales"),
        ("sale_without_lines", "erp_sales", "sale_id", "erp_sales_items"),
        ("unknown_product", "erp_sales_items", "product_id", "erp_products"),
        ("unknown_customer", "erp_sales", "customer_id", "erp_customers"),
        ("document_without_sale", "reco_documents", "sale_id", "erp_sales"),
    )
)

CUSTOMER_COHORTS = """
WITH used AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT customer_id, total_amount, date_trunc('month', sale_datetime)::date AS month
          FROM erp_sales WHERE customer_id IS NOT NULL AND sale_datetime IS NOT NULL)),
calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM used)) + 1)) AS since
    FROM used GROUP BY 1),
months AS (
    SELECT c.cohort_month, since::int AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, count(customer_id) AS orders,
           active_customers / cohort_size AS retention_rate,
           coalesce(sum(total_amount), 0)::decimal(28,2) AS revenue
    FROM calendar c
    LEFT JOIN used u ON u.cohort_month = c.cohort_month AND date_diff('month', u.cohort_month, month) = since
    GROUP BY 1, 2, 3)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::decimal(28,2)
              AS cumulative_revenue
FROM months"""

STOCK_COVER = """
WITH dated AS (
    SELECT product_id, try_cast(quantity::varchar AS decimal(28,4)) AS units, sale_datetime::date AS day
    FROM erp_sales_items JOIN erp_sales USING (sale_id)),
sold AS (
    SELECT product_id, max(day) FILTER (units > 0) AS last_sold,
           sum(units) FILTER (day > (SELECT max(sale_datetime)::date - 28 FROM erp_sales)) AS units
    FROM dated GROUP BY 1)
SELECT product_id, supplier_code, stock, coalesce(units, 0)::decimal(28,4) AS units_sold, last_sold,
       CASE WHEN units_sold > 0 THEN 28 * stock::double / units_sold END AS days_of_cover,
       (stock * unit_cost::decimal(28,2))::decimal(28,2) AS stock_value,
       CASE WHEN stock IS NULL THEN 'unknown' WHEN units_sold <= 0 THEN 'idle'
            WHEN stock < units_sold THEN 'short' ELSE 'covered' END AS status
FROM erp_products LEFT JOIN sold USING (product_id)"""

MARGINS_AT_SALE_TIME = f"""
WITH {DECODED_CTES},
lines AS (SELECT *, try_cast(quantity::varchar AS decimal(30,16)) AS units FROM ({upsert_sql(SALE_LINES)}))
SELECT sale_id, line_n, sale_datetime, product_id, version AS product_version, lines.unit_price,
       listed.unit_price AS list_price, unit_cost, net_amount,
       ((lines.unit_price - listed.unit_price) * units)::decimal(28,2) AS price_gap,
       (net_amount - unit_cost * units)::decimal(28,2) AS margin
FROM lines JOIN ({upsert_sql(SALES)}) USING (sale_id)
LEFT JOIN ({version_history_sql(PRODUCTS)}) listed ON entity_id = product_id
    AND coalesce(epoch_us(valid_from) <= epoch_us(sale_datetime), true)
    AND coalesce(epoch_us(valid_to) > epoch_us(sale_datetime), true)
WHERE sale_datetime IS NOT NULL"""

ALLOCATE_SALE_TOTALS = """
WITH weighed AS (
    SELECT sale_id, line_n, product_id, unnest(['discount', 'tax', 'total']) AS kind,
           (unnest([discount_header, tax, total_amount])::decimal(30,2) * 100)::hugeint AS cents,
           coalesce(net_amount::decimal(30,2) * 100, 0)::hugeint AS net
    FROM erp_sales LEFT JOIN erp_sales_items USING (sale_id)),
fractions AS (
    SELECT *, cents * if(sum(net) OVER split = 0, 1, net * sign(sum(net) OVER split)) AS top,
           if(sum(net) OVER split = 0, count(*) OVER split, abs(sum(net) OVER split)) AS bottom
    FROM weighed WINDOW split AS (PARTITION BY sale_id, kind)),
rounded AS (SELECT *, (top % bottom + bottom) % bottom AS lost, (top - lost) // bottom AS given FROM fractions),
shares AS (
    SELECT *, given + (row_number() OVER (split ORDER BY lost DESC, line_n) <= cents - sum(given) OVER split)::int
                  AS share
    FROM rounded WINDOW split AS (PARTITION BY sale_id, kind))
SELECT sale_id, line_n, product_id,
       max(money) FILTER (kind = 'discount') AS discount_share, max(money) FILTER (kind = 'tax') AS tax_share,
       max(money) FILTER (kind = 'total') AS total_share
FROM (SELECT *, (share::decimal(35,0) * 0.01)::decimal(38,2) AS money FROM shares) GROUP BY ALL"""
