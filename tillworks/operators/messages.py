"""Encode entity rows as messages and decode messages into change records. Supports batch and streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import json_values, parsing
from tillworks.operators.relational import compute_once
from tillworks.operators.upsert import VERSION_STAMP_EXPR, stamp_of
from tillworks.schemas import (
    ENTITIES,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SALE_LINES,
    SALES,
    Entity,
)
from tillworks.session import configure_session

IS_ACCEPTED = "status = 'accepted'"
USABLE_STATUSES = ("accepted", "control")

REJECTED_MESSAGE_SCHEMA = {**MESSAGE_SCHEMA, "reason": "string"}
SALE_EVENT_SCHEMA = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "sale_id": "bigint",
    "sale_timestamp": "timestamp_ntz",
    "customer_id": "bigint",
}


def json_payload(columns: Iterable[Column | str]) -> Column:
    """Serialize columns to a JSON object. Nulls are included because an absent field means "unchanged"."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": parsing.TIMESTAMP_FORMAT,
    }
    return F.to_json(F.struct(*columns), options)


def encode(records: DataFrame, entity: Entity) -> DataFrame:
    """Encode each record as a message keyed by its id. Lines use their sale's id so they share a partition."""
    return records.select(
        F.col(entity.keys[0]).cast("string").alias("msg_key"),
        json_payload(entity.columns).alias("msg_value"),
    )


def with_body(
    messages: DataFrame, topics: Sequence[str], fields: Iterable[str]
) -> DataFrame:
    """Filter to `topics` and parse `fields` into `body`, which is null unless the payload is a JSON object."""
    configure_session(messages.sparkSession)
    topic_messages = messages.filter(F.col("topic").isin(*topics))
    parsed = compute_once(
        topic_messages, json_values.parse("msg_value", fields), "parsed"
    )
    return parsed.selectExpr(
        "* EXCEPT (parsed)",
        f"{json_values.complete_object_or_null('parsed', 'msg_value')} AS body",
    )


def decode(messages: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse the entities' messages and add their key (`entity_id`, `line_n`) and `status`.

    The status is `empty`, `malformed`, `control`, `missing_key` or `accepted`.
    """
    fields = dict.fromkeys(
        ["init", *(name for entity in entities for name in entity.columns)]
    )
    entity_id_cases = " ".join(
        f"WHEN '{entity.topic}' THEN {json_values.to_id(f'body.{entity.keys[0]}')}"
        for entity in entities
    )
    is_line = f"topic = '{SALE_LINES.topic}'"
    line_n = (
        json_values.to_id("body.line_n", "int")
        if SALE_LINES in entities
        else "int(NULL)"
    )
    keyed = with_body(
        messages, [entity.topic for entity in entities], fields
    ).selectExpr(
        "*",
        f"CASE topic {entity_id_cases} END AS entity_id",
        f"if({is_line}, {line_n}, NULL) AS line_n",
    )
    return keyed.selectExpr(
        "*",
        f"""CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
                 WHEN body IS NULL THEN 'malformed'
                 WHEN {json_values.is_true("body.init")} THEN 'control'
                 WHEN entity_id IS NULL OR ({is_line} AND line_n IS NULL) THEN 'missing_key'
                 ELSE 'accepted' END AS status""",
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid messages as received, with the rejection reason."""
    invalid = decoded.filter(~F.col("status").isin(*USABLE_STATUSES))
    return invalid.selectExpr(*MESSAGE_SCHEMA, "status AS reason")


def decoding_report(decoded: DataFrame) -> DataFrame:
    """Return each message's status, key and field count, deduplicating redeliveries."""
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "status",
        f"if({IS_ACCEPTED}, entity_id, NULL) AS entity_id",
        f"if({IS_ACCEPTED}, line_n, NULL) AS line_n",
        f"if({IS_ACCEPTED}, {json_values.field_count('msg_value')}, NULL) AS field_count",
    ).distinct()


def changes(
    decoded: DataFrame, entity: Entity, attributes: Iterable[str] | None = None
) -> DataFrame:
    """Convert the entity's accepted messages to typed rows, with a version stamp for each field present.

    Pass `attributes` to select a subset of fields and avoid the cost of converting the rest.
    """
    attribute_names = list(entity.attributes if attributes is None else attributes)
    raw_changes = decoded.filter(
        f"topic = '{entity.topic}' AND {IS_ACCEPTED}"
    ).selectExpr(
        f"entity_id AS {entity.keys[0]}",
        *entity.keys[1:],
        "msg_partition",
        "msg_offset",
        "msg_time",
        *(f"{json_values.text(f'body.{name}')} AS {name}" for name in attribute_names),
        *(
            f"if({json_values.is_present(f'body.{name}')}, {VERSION_STAMP_EXPR}, NULL) AS {stamp_of(name)}"
            for name in attribute_names
        ),
    )
    return raw_changes.withColumns(
        {
            name: F.expr(parsing.convert(name, entity.columns[name]))
            for name in attribute_names
        }
    )


def decode_entity_changes(
    messages: DataFrame, entity: Entity, attributes: Iterable[str] | None = None
) -> DataFrame:
    """Apply `decode` and then `changes`, for jobs that consume a single topic."""
    return changes(decode(messages, [entity]), entity, attributes)


def sale_events(messages: DataFrame) -> DataFrame:
    """Parse sale messages and return those that can be scored.

    Also accepts the legacy fields sent by older tills: `id` for `sale_id` and `fecha_venta` for `sale_datetime`.
    """
    fields = ("sale_id", "id", "sale_datetime", "fecha_venta", "customer_id")
    text, to_id = json_values.text, json_values.to_id
    sale_id = f"if({text('body.sale_id')} IS NULL, {to_id('body.id')}, {to_id('body.sale_id')})"
    sale_time = f"coalesce(nullif({text('body.sale_datetime')}, ''), {text('body.fecha_venta')})"
    events = with_body(messages, [SALES.topic], fields).selectExpr(
        "msg_partition",
        "msg_offset",
        "msg_time",
        f"{sale_id} AS sale_id",
        f"{parsing.convert(sale_time, 'timestamp_ntz')} AS sale_timestamp",
        f"{to_id('body.customer_id')} AS customer_id",
    )
    return events.filter("sale_id IS NOT NULL")


def resolve_customers(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Fill a missing `customer_id` from the stored sale header and record its origin in `customer_source`."""
    headers = sales.selectExpr("sale_id", "customer_id AS header_customer_id")
    return events.join(headers, "sale_id", "left").selectExpr(
        *(name for name in events.columns if name != "customer_id"),
        "coalesce(customer_id, header_customer_id) AS customer_id",
        """CASE WHEN customer_id IS NOT NULL THEN 'message'
                WHEN header_customer_id IS NOT NULL THEN 'header'
                ELSE 'none' END AS customer_source""",
    )
