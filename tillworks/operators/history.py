"""SCD Type 2 history: every version of a product or customer, with its validity interval.

For each key, the history has one row per message and one for the stored row, each holding the full
state at that position. A late-arriving message only affects subsequent states, so a batch replays
each key from the state just before its earliest message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import (
    RANGE,
    with_preceding_max,
    join_to_aggregate,
    running_total,
)
from tillworks.operators.upsert import (
    VERSION_STAMP_EXPR,
    VERSION_STAMP_TYPE,
    stamp_of,
    merge_by_sum,
)
from tillworks.schemas import Columns, Entity
from tillworks.scratch import materialize

# Size of the offset range within which a single task replays a key's messages.
_OFFSETS_PER_RANGE = 1 << 16
_INITIAL_STAMP = f"cast(({-(2**63)}L, 0) AS {VERSION_STAMP_TYPE})"


def state_columns(entity: Entity) -> Columns:
    """Return the state schema. An unchanged state keeps the previous `version` and has null `changed_columns`."""
    fields = {
        name: f"struct<set_by: {VERSION_STAMP_TYPE}, value: {dtype}>"
        for name, dtype in entity.attributes.items()
    }
    version_fields = {
        "valid_from": "timestamp",
        "version": "int",
        "changed_columns": "array<string>",
    }
    return {
        entity.keys[0]: "bigint",
        "position": VERSION_STAMP_TYPE,
        **fields,
        **version_fields,
    }


def build_initial_states(df: DataFrame, entity: Entity) -> DataFrame:
    """Convert stored rows to version 1 states with an unbounded (null) `valid_from`."""
    column_types = state_columns(entity)
    return df.selectExpr(
        entity.keys[0],
        f"{_INITIAL_STAMP} AS position",
        *(
            f"cast((NULL, {name}) AS {column_types[name]}) AS {name}"
            for name in entity.attributes
        ),
        "timestamp(NULL) AS valid_from",
        "1 AS version",
        "cast(array() AS array<string>) AS changed_columns",
    )


def replay(states: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply rows from `messages.changes` to their keys' existing `states` and return the new or updated states."""
    key = entity.keys[0]
    attributes = sorted(entity.attributes)
    events = changes.selectExpr(
        key,
        f"{VERSION_STAMP_EXPR} AS position",
        *(
            f"struct({stamp_of(name)} AS set_by, {name} AS value) AS {name}"
            for name in attributes
        ),
        "msg_time AS valid_from",
    )
    events = _get_affected_states(states, events, key).unionByName(
        events, allowMissingColumns=True
    )
    events = merge_by_sum()(events, [key, "position"]).withColumn(
        RANGE, F.expr(f"position.msg_offset div {_OFFSETS_PER_RANGE}")
    )
    with_previous = with_preceding_max(
        materialize(events, "steps"),
        "position",
        ["position", "valid_from", *attributes],
        group=[key],
    )

    diff_exprs = ", ".join(
        f"if({name}.value <=> {name}_before.value, NULL, '{name}')"
        for name in attributes
    )
    changed_columns_expr = f"if(position_before IS NULL, array(), nullif(array_compact(array({diff_exprs})), array()))"
    replayed = (
        with_previous.withColumns(
            {
                name: F.greatest(name, f"{name}_before")
                for name in ["valid_from", *attributes]
            }
        )
        .withColumn("changed_columns", F.expr(changed_columns_expr))
        .select(*events.columns, "changed_columns")
    )
    version_increment = "coalesce(base_version, int(changed_columns IS NOT NULL))"
    versioned = running_total(
        materialize(replayed, "states"),
        "position",
        "version",
        group=[key],
        weight=version_increment,
    )
    updated = versioned.filter("base_version IS NULL").withColumn(
        "version", F.expr("int(version)")
    )
    return updated.select(*state_columns(entity))


def versions(states: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per version with the entity's columns. `valid_to` is the next version's `valid_from`."""
    key = entity.keys[0]
    changed_states = states.filter("changed_columns IS NOT NULL")
    end_times = changed_states.selectExpr(
        key, "version - 1 AS version", "valid_from AS valid_to"
    )
    value_exprs = (f"{name}.value AS {name}" for name in entity.attributes)
    return changed_states.join(end_times, [key, "version"], "left").selectExpr(
        key, "version", "valid_from", "valid_to", "changed_columns", *value_exprs
    )


def _get_affected_states(states: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return each key's states from its earliest event onward, plus the preceding state with `base_version` set."""
    matched_states = join_to_aggregate(
        states, events.groupBy(key).agg(F.min("position").alias("earliest")), key
    )
    base_positions = (
        matched_states.filter("position < earliest")
        .groupBy(key)
        .agg(F.max("position").alias("base"))
    )
    return (
        join_to_aggregate(matched_states, base_positions, key, "left")
        .filter("base IS NULL OR position >= base")
        .withColumn("base_version", F.expr("if(position = base, version, NULL)"))
        .drop("earliest", "base", "version", "changed_columns")
    )
