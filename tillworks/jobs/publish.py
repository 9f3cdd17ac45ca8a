"""Publish entity records to their topics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import MissingInputError
from tillworks.operators import csv_records, messages
from tillworks.schemas import ENTITIES, PRODUCTS, SALE_LINES, Entity
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import read_entity
from tillworks.sources.topics import TopicSink

log = logging.getLogger(__name__)


def publish_folder(spark: SparkSession, folder: str, sink: TopicSink) -> dict[str, int]:
    """Publish the entity CSV files in a folder and return the message count per topic."""
    return publish(
        {entity: read_entity(spark, folder, entity) for entity in ENTITIES}, sink
    )


def publish_landed_files(files: DataFrame, sink: TopicSink) -> dict[str, int]:
    """Publish the entity files in a landing table and return the message count per topic."""
    count_exprs = (
        f"count_if(entity = '{entity.name}') AS {entity.name}" for entity in ENTITIES
    )
    for name, count in files.selectExpr(*count_exprs).first().asDict().items():
        if count == 0:
            raise MissingInputError(f"There is no {name} file.")
    return publish(
        {
            entity: csv_records.parse_entity_records(files, entity)
            for entity in ENTITIES
        },
        sink,
    )


def publish(records: Mapping[Entity, DataFrame], sink: TopicSink) -> dict[str, int]:
    """Publish all entities, products first so they are available before any line that references them."""
    if records[SALE_LINES].isEmpty():
        raise MissingInputError("There are no sale lines to publish.")

    def publish_entity(entity: Entity) -> tuple[str, int]:
        return entity.topic, sink.publish(
            entity.topic, messages.encode(records[entity], entity)
        )

    other_entities = [entity for entity in ENTITIES if entity is not PRODUCTS]
    counts = dict(
        [
            publish_entity(PRODUCTS),
            *map_concurrently(
                records[PRODUCTS].sparkSession, publish_entity, other_entities
            ),
        ]
    )
    log.info("Published %s", counts)
    return counts
