"""Streaming ingestion of the four entity tables from their topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import messages
from tillworks.operators.upsert import keep_first_by
from tillworks.schemas import ENTITIES, MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.tables import Tables
from tillworks.sources.warehouse import EntityTable
from tillworks.streaming.job import StreamJob


def rejected_messages(spark: SparkSession, warehouse_path: str) -> KeyedTable:
    """Return the dead-letter table: one row per rejected message, with its raw value and rejection reason."""
    path = f"{warehouse_path}/rejected_messages"
    return KeyedTable(
        spark,
        path,
        messages.REJECTED_MESSAGE_SCHEMA,
        MESSAGE_ID_COLUMNS,
        keep_first_by("msg_time"),
    )


class EntityIngest(StreamJob):
    """Applies field-level upserts for every batch, regardless of size. Rows are never deleted."""

    topics = tuple(entity.topic for entity in ENTITIES)

    def __init__(self, spark: SparkSession, warehouse_path: str) -> None:
        self._spark = spark
        self.tables = {
            entity: EntityTable(spark, warehouse_path, entity) for entity in ENTITIES
        }
        self.rejects = rejected_messages(spark, warehouse_path)

    def seed(self, tables: Tables) -> None:
        """Initialize the entity tables from existing `tables`, skipping any that are already populated."""
        run_concurrently(
            self._spark,
            *(
                partial(table.seed, tables.entity(entity))
                for entity, table in self.tables.items()
            ),
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return messages.decode(raw_messages)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        # Parsed payloads are many times larger than raw messages, and caching would keep each task's partition whole.
        # Files are re-split for each reader, which parses only its own topic and fields.
        classified = materialize(batch_df.select(*MESSAGE_SCHEMA, "status"), "messages")
        # Collects at most one row per topic and status, used to skip tables with no changes in this batch.
        topic_statuses = set(
            map(tuple, classified.select("topic", "status").distinct().collect())
        )
        upserts = [
            partial(
                table.upsert,
                messages.decode_entity_changes(classified.drop("status"), entity),
                batch_id,
            )
            for entity, table in self.tables.items()
            if (entity.topic, "accepted") in topic_statuses or not table.exists()
        ]
        if any(status not in messages.USABLE_STATUSES for _, status in topic_statuses):
            upserts.append(
                partial(self.rejects.upsert, messages.rejected(classified), batch_id)
            )
        run_concurrently(self._spark, *upserts)
