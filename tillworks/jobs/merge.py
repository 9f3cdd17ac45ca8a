"""Merge messages into an entity table in batch mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.operators import messages, upsert
from tillworks.sources.warehouse import EntityTable


def merge_messages(table: EntityTable, message_batch: DataFrame) -> DataFrame:
    """Upsert the accepted messages and return the table with each row's `outcome`.

    Readers see the previous snapshot until the merge completes.
    """
    entity = table.entity
    previous_snapshot = table.read()
    changes = table.upsert(messages.decode_entity_changes(message_batch, entity))
    unaffected_rows = previous_snapshot.join(changes, entity.keys[0], "left_anti")
    affected_rows = upsert.classify_changes(table.last_difference(), entity)
    return affected_rows.unionByName(
        unaffected_rows.selectExpr(*entity.columns, "'unchanged' AS outcome")
    )
