"""Streaming job that maintains product and customer history from their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import history, messages
from tillworks.operators.upsert import keep_last_by
from tillworks.schemas import CUSTOMERS, PRODUCTS, Entity
from tillworks.scratch import materialize
from tillworks.session import map_concurrently
from tillworks.sources.keyed_table import REVISION, KeyedTable
from tillworks.sources.tables import Tables
from tillworks.streaming.job import Monitor

DIMENSIONS = (PRODUCTS, CUSTOMERS)


class DimensionHistory(Monitor):
    """Maintains one history table per dimension, preserving every version that an upsert would overwrite."""

    topics = tuple(entity.topic for entity in DIMENSIONS)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._states = {
            entity: KeyedTable(
                spark,
                f"{base_path}/{entity.name}_history",
                {**history.state_columns(entity), REVISION: "bigint"},
                [entity.keys[0], "position"],
                keep_last_by(REVISION),
            )
            for entity in DIMENSIONS
        }

    def seed(self, tables: Tables) -> None:
        """Load the stored rows as the initial versions."""
        for entity, state_table in self._states.items():
            state_table.seed(
                history.build_initial_states(tables.entity(entity), entity)
            )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        def update_history(entity: Entity) -> None:
            changes = materialize(
                messages.decode_entity_changes(batch_df, entity), "changes"
            )
            table = self._states[entity]
            if not changes.isEmpty():
                table.upsert(
                    history.replay(
                        table.lookup(changes).drop(REVISION), changes, entity
                    ),
                    batch_id,
                )

        map_concurrently(self._spark, update_history, DIMENSIONS)

    def versions(self, entity: Entity) -> DataFrame:
        return history.versions(self._states[entity].read(), entity)

    def current(self) -> DataFrame:
        """Return the versions of both dimensions by `entity` and `entity_id`, with nulls for missing columns."""
        products, customers = (
            self.versions(entity)
            .withColumnRenamed(entity.keys[0], "entity_id")
            .selectExpr(f"'{entity.name}' AS entity", "*")
            for entity in DIMENSIONS
        )
        return products.unionByName(customers, allowMissingColumns=True)
