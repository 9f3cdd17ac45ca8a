"""Merge rules that reduce all versions of a key to its current row.

Every rule uses partial aggregation before the shuffle, so a hot key costs no more than any other.
Every rule is also associative, so the result does not depend on how the versions are batched or on
the order in which batches arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.schemas import Entity

# The offset and partition of the message that set a field. The highest version takes precedence.
VERSION_STAMP_EXPR = "struct(msg_offset, msg_partition)"
VERSION_STAMP_TYPE = "struct<msg_offset: bigint, msg_partition: int>"


def stamp_of(column: str) -> str:
    return f"{column}_set_by"


def build_versioned_schema(entity: Entity, attributes: Iterable[str]) -> dict[str, str]:
    """Build a schema of the entity's keys and the given attributes, with a version stamp per attribute.

    A version stamp is null until a message sets its attribute.
    """
    columns = {key: entity.columns[key] for key in entity.keys}
    for name in attributes:
        columns |= {name: entity.columns[name], stamp_of(name): VERSION_STAMP_TYPE}
    return columns


def latest_fields(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert each field from the latest message that contains it, even if its value is null.

    A field absent from every message keeps its stored value. Columns without a version stamp describe
    the row's first arrival and keep their minimum value.
    """
    versioned_cols = [name for name in rows.columns if stamp_of(name) in rows.columns]
    handled_cols = {*keys, *versioned_cols, *map(stamp_of, versioned_cols)}
    unversioned_cols = [name for name in rows.columns if name not in handled_cols]
    # A stored value has a null version stamp, so it sorts above an absent field and below any update.
    latest = rows.groupBy(*keys).agg(
        *(
            F.expr(f"max(struct({stamp_of(name)}, {name})) AS {name}")
            for name in versioned_cols
        ),
        *(F.expr(f"min({name}) AS {name}") for name in unversioned_cols),
    )
    return latest.selectExpr(
        *keys, *(f"{name}.*" for name in versioned_cols), *unversioned_cols
    )


def apply_changes(target: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply the output of `messages.changes` to the entity's rows without persisting the result."""
    rows = target.unionByName(changes, allowMissingColumns=True).select(
        *build_versioned_schema(entity, entity.attributes)
    )
    return latest_fields(rows, entity.keys).select(*entity.columns)


def keep_last_by(*order_by: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Return a merge rule that keeps the row with the highest `order_by` values for each key."""
    return lambda rows, keys: _deduplicate_by_order(rows, keys, order_by, "max_by")


def keep_first_by(*order_by: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Return a merge rule that keeps the row with the lowest `order_by` values for each key."""
    return lambda rows, keys: _deduplicate_by_order(rows, keys, order_by, "min_by")


def distinct_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop redelivered duplicates from a log, keeping every distinct row for each key."""
    return rows.distinct()


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas per key, dropping keys whose measures all net to zero."""
    measures = [name for name in rows.columns if name not in keys]
    types = dict(rows.dtypes)
    sums = rows.groupBy(*keys).agg(
        *(
            F.expr(f"cast(coalesce(sum({name}), 0) AS {types[name]}) AS {name}")
            for name in measures
        )
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in measures))


def merge_by_sum(*sum_cols: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Return a merge rule that sums `sum_cols` and takes the maximum of every other non-key column."""
    return lambda rows, keys: rows.groupBy(*keys).agg(
        *(
            (F.sum if name in sum_cols else F.max)(name).alias(name)
            for name in rows.columns
            if name not in keys
        )
    )


def classify_changes(changelog: DataFrame, entity: Entity) -> DataFrame:
    """Classify each new row (`sign` +1) against its old row (-1) as `inserted`, `updated` or `unchanged`."""
    values = f"struct({', '.join(entity.attributes)})"
    versions = changelog.groupBy(*entity.keys).agg(
        F.expr(f"max({values}) FILTER (WHERE sign < 0) AS previous"),
        F.expr(f"max({values}) FILTER (WHERE sign > 0) AS current"),
    )
    return versions.selectExpr(
        *entity.keys,
        "current.*",
        """CASE WHEN previous IS NULL THEN 'inserted'
                WHEN previous <=> current THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )


def _deduplicate_by_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    payload = ", ".join(name for name in rows.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({payload}), struct({', '.join(order_by)})) AS kept"
    )
    return rows.groupBy(*keys).agg(selected_row).selectExpr(*keys, "kept.*")
