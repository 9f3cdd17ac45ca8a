"""Queries on entity files and entity messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.merge import merge_messages
from tillworks.jobs.publish import publish_landed_files
from tillworks.operators import csv_records, messages
from tillworks.schemas import ENTITIES, MONEY, PRODUCTS, SALE_LINES, SALES, Entity
from tillworks.scratch import new_scratch_path
from tillworks.sources.tables import Tables
from tillworks.sources.topics import FileTopics
from tillworks.sources.warehouse import EntityTable
from tillworks.streaming.ingest import rejected_messages


def coerce_entity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed entity files into typed records without rejecting any."""
    return csv_records.parse_entity_records(Tables(spark, folder).entity_files)


def publish_entity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed entity files and return each message with its null count and main amount."""
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    publish_landed_files(Tables(spark, folder).entity_files, topics)
    published = topics.read([entity.topic for entity in ENTITIES])
    parsed = published.selectExpr(
        "*", "from_json(msg_value, 'map<string,variant>') AS fields"
    )
    return parsed.selectExpr(
        "topic",
        "msg_key",
        "msg_value",
        "size(filter(map_values(fields), value -> is_variant_null(value))) AS null_fields",
        f"""cast(CASE topic WHEN '{PRODUCTS.topic}' THEN fields.unit_price
                            WHEN '{SALES.topic}' THEN fields.total_amount
                            WHEN '{SALE_LINES.topic}' THEN fields.net_amount
                 END AS {MONEY}) AS amount""",
    )


def decode_entity_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages and return the status and key of every entity message."""
    decoded = messages.decode(Tables(spark, folder).entity_messages)
    rejected_messages(spark, new_scratch_path(spark, "warehouse")).upsert(
        messages.rejected(decoded)
    )
    return messages.decoding_report(decoded)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert product messages and return each product with its merge outcome."""
    return _upsert_into_copy(Tables(spark, folder), PRODUCTS)


def upsert_sales_items(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sale line messages and return each line with its merge outcome."""
    return _upsert_into_copy(Tables(spark, folder), SALE_LINES)


def valid_sale_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale events that can be scored, each with its resolved customer."""
    tables = Tables(spark, folder)
    events = messages.sale_events(tables.entity_messages).distinct()
    return messages.resolve_customers(events, tables.sales)


def _upsert_into_copy(tables: Tables, entity: Entity) -> DataFrame:
    table = EntityTable(
        tables.spark, new_scratch_path(tables.spark, "warehouse"), entity
    )
    table.seed(tables.entity(entity))
    return merge_messages(table, tables.entity_messages)
