"""DuckDB reference SQL for the queries in `plans.ingestion`."""

from tillworks.schemas import PRODUCTS, SALE_LINES, Entity

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_DATETIME_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
}


def converted(text: str, sql_type: str) -> str:
    """Build SQL that casts `text` to `sql_type`, yielding null for invalid input."""
    if sql_type == "string":
        return text
    value = (
        f"trunc(try_cast({text} AS decimal(38,18)))"
        if sql_type.endswith("int")
        else text
    )
    matches_format = f"regexp_full_match({text}, '{_DATETIME_PATTERNS.get(sql_type, NUMBER_PATTERN)}')"
    return f"CASE WHEN {matches_format} THEN try_cast({value} AS {sql_type.removesuffix('_ntz')}) END"


def parse_id_sql(text: str, sql_type: str = "bigint") -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


def parsed(table: str) -> str:
    """Build a subquery that parses each message into `body`, which is null unless it is a JSON object."""
    return f"""(
    SELECT *, CASE WHEN json_type(attempt) = 'OBJECT' THEN attempt END AS body
    FROM (SELECT *, coalesce(try_cast(msg_value AS json),
                             try_cast(replace(msg_value, '''', '"') AS json)) AS attempt
          FROM {table}))"""


DECODED_CTES = f"""
delivered AS MATERIALIZED (
    SELECT *,
           {parse_id_sql("(body ->> key_field)")} AS entity_id,
           CASE WHEN topic = 'erp.sales_items' THEN {parse_id_sql("(body ->> 'line_n')", "int")}
           END AS line_n,
           CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
                WHEN body IS NULL THEN 'malformed'
                WHEN (body -> 'init')::varchar = 'true' THEN 'control'
                WHEN entity_id IS NULL OR topic = 'erp.sales_items' AND line_n IS NULL
                    THEN 'missing_key'
                ELSE 'accepted' END AS status
    FROM {parsed("erp_messages")}
    JOIN (VALUES ('erp.products', 'product_id'), ('erp.customers', 'customer_id'),
                 ('erp.sales', 'sale_id'), ('erp.sales_items', 'sale_id')) t(topic, key_field)
    USING (topic)),
decoded AS (SELECT DISTINCT * FROM delivered),
accepted AS (FROM decoded WHERE status = 'accepted')"""


def upsert_sql(entity: Entity) -> str:
    """Build SQL that applies accepted messages to the entity's rows and adds an `outcome` column.

    Requires `DECODED_CTES`.
    """
    keys = ", ".join(entity.keys)
    update_aggs = ", ".join(
        f"""list({converted(f"(body ->> '{name}')", sql_type)} ORDER BY msg_offset, msg_partition)
            FILTER (json_exists(body, '$.{name}')) AS {name}"""
        for name, sql_type in entity.attributes.items()
    )
    merged_values = {
        name: f"CASE WHEN sent.{name} IS NULL THEN kept.{name} ELSE sent.{name}[-1] END"
        for name in entity.attributes
    }
    has_changes = " OR ".join(
        f"{value} IS DISTINCT FROM kept.{name}" for name, value in merged_values.items()
    )
    return f"""
    SELECT {keys}, {", ".join(f"{value} AS {name}" for name, value in merged_values.items())},
           CASE WHEN kept.{entity.keys[0]} IS NULL THEN 'inserted'
                WHEN {has_changes} THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM {entity.table} kept
    FULL JOIN (SELECT entity_id AS {entity.keys[0]}, line_n, {update_aggs}
               FROM accepted WHERE topic = '{entity.topic}' GROUP BY 1, 2) sent USING ({keys})"""


def version_history_sql(entity: Entity) -> str:
    """Build SQL for the entity's SCD Type 2 history from its stored rows and accepted messages.

    Requires `DECODED_CTES`.
    """
    columns = sorted(entity.attributes)
    update_exprs = ", ".join(
        f"""CASE WHEN json_exists(body, '$.{name}')
                 THEN [{converted(f"(body ->> '{name}')", entity.columns[name])}] END AS {name}"""
        for name in columns
    )
    changed_cols = ", ".join(
        f"if({name} IS DISTINCT FROM lag({name}) OVER story, '{name}', NULL)"
        for name in columns
    )
    window_clause = "WINDOW story AS (PARTITION BY entity_id ORDER BY msg_offset NULLS FIRST, msg_partition)"
    return f"""
    WITH steps AS (
        SELECT entity_id, msg_offset, msg_partition, msg_time, {update_exprs} FROM accepted WHERE topic = '{entity.topic}'
        UNION ALL BY NAME
        SELECT {entity.keys[0]} AS entity_id, {", ".join(f"[{name}] AS {name}" for name in columns)}
        FROM {entity.table}),
    states AS (
        SELECT entity_id, msg_offset, msg_partition, max(msg_time) OVER story AS valid_from,
               {", ".join(f"(last_value({name} IGNORE NULLS) OVER story)[1] AS {name}" for name in columns)}
        FROM steps {window_clause}),
    compared AS (
        SELECT *, row_number() OVER story = 1 AS is_first,
               list_filter([{changed_cols}], lambda name: name IS NOT NULL) AS changed
        FROM states {window_clause})
    SELECT '{entity.name}' AS entity, entity_id, (row_number() OVER story)::int AS version, valid_from,
           lead(valid_from) OVER story AS valid_to, if(is_first, [], changed) AS changed_columns, {", ".join(columns)}
    FROM compared WHERE is_first OR len(changed) > 0 {window_clause}"""


DECODE_ENTITY_MESSAGES = f"""
WITH {DECODED_CTES}
SELECT topic, msg_partition, msg_offset, status,
       CASE WHEN status = 'accepted' THEN entity_id END AS entity_id,
       CASE WHEN status = 'accepted' THEN line_n END AS line_n,
       CASE WHEN status = 'accepted' THEN list_unique(json_keys(body))::int END AS field_count
FROM decoded"""

UPSERT_PRODUCTS = f"WITH {DECODED_CTES} {upsert_sql(PRODUCTS)}"

UPSERT_SALES_ITEMS = f"WITH {DECODED_CTES} {upsert_sql(SALE_LINES)}"

VALID_SALE_EVENTS = f"""
WITH fields AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time,
           coalesce(body ->> 'sale_id', body ->> 'id') AS id,
           coalesce(nullif(body ->> 'sale_datetime', ''), body ->> 'fecha_venta') AS sold_at,
           body ->> 'customer_id' AS customer
    FROM {parsed("erp_messages")} WHERE topic = 'erp.sales'),
typed AS (SELECT *, {parse_id_sql("id")} AS sale_id, {parse_id_sql("customer")} AS sent_customer FROM fields)
SELECT msg_partition, msg_offset, msg_time, sale_id,
       {converted("sold_at", "timestamp_ntz")} AS sale_timestamp,
       coalesce(sent_customer, header.customer_id) AS customer_id,
       CASE WHEN sent_customer IS NOT NULL THEN 'message'
            WHEN header.customer_id IS NOT NULL THEN 'header' ELSE 'none' END AS customer_source
FROM typed LEFT JOIN erp_sales header USING (sale_id) WHERE sale_id IS NOT NULL"""
