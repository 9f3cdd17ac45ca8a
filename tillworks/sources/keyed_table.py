"""Merge-on-read upserts on plain Parquet, whose cost scales with batch size rather than table size.

A table consists of a snapshot and the change sets written after it. Reads combine them using the table's
merge rule, a `groupBy` from `operators.upsert`. Change sets are compacted together when there are many, and
into a new snapshot once they make up a large enough fraction of the table. Large versions are partitioned by
key range (`key_folders`), so a micro-batch reads only the pages that may contain its ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.filesystem import Folder
from tillworks.operators.relational import without_broadcast, union_all
from tillworks.schemas import Columns, to_ddl
from tillworks.scratch import materialize
from tillworks.sources.key_folders import RangePartitionedTable, KeyLayout
from tillworks.sources.versions import Version, VersionedFolder, get_live_versions

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]

# If the schema includes this column, it is populated with a number that increases with every upsert.
REVISION = "revision"

# For versions up to this many rows, a full scan is faster than working out which data to skip.
MAX_UNSORTED_ROWS = 1_000_000
MAX_CHANGE_SETS = 16
MAX_CHANGED_FRACTION = 0.25
# Spark decides whether to broadcast from the size on disk, where ids are far smaller than in a hash table.
MAX_BROADCAST_IDS = 1_000_000
# Full keys may be composite, and reading a table broadcasts them twice.
MAX_BROADCAST_KEYS = 250_000


class KeyedTable:
    """A table that combines rows with the same key using a merge rule.

    Set `max_unsorted_rows` to None to disable range partitioning for a table that is only read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        merge_rule: MergeRule,
        *,
        nullable_keys: bool = False,
        max_unsorted_rows: int | None = MAX_UNSORTED_ROWS,
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._columns = columns
        self._keys = list(keys)
        self._merge = merge_rule
        self._nullable_keys = nullable_keys
        self._max_unsorted_rows = max_unsorted_rows
        self._max_change_sets = max_change_sets
        self._folders_of = lru_cache(max_change_sets)(self._open)

    def exists(self) -> bool:
        return bool(self._versions.committed())

    def seed(self, df: DataFrame, expected_rows: int | None = None) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self.exists():
            row_count = df.count() if expected_rows is None else expected_rows
            self._write("snapshot", df, row_count)

    def upsert(self, changes_df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Write a change set and return the stored rows.

        Streaming jobs pass `batch_name` to make retries idempotent: if the batch's changes were
        already committed, they are not written again.
        """
        live_versions = self._live()
        label = "changes" if batch_name is None else f"changes-{batch_name}"
        if (
            batch_name is not None
            and live_versions
            and live_versions[-1].label == label
        ):
            return self._scan(live_versions[-1:])
        if (
            sum(version.kind == "changes" for version in live_versions)
            >= self._max_change_sets
        ):
            self._fold(live_versions)
        version = self._versions.reserve(label)
        self._conform(changes_df, version).write.parquet(version.path)
        self._versions.commit(version)
        return self._scan([version])

    def next_revision(self) -> int:
        """Return a revision number higher than that of any stored upsert."""
        return self._versions.reserve("changes").number

    def last_difference(self) -> DataFrame:
        """Return before and after images of the rows for every leading key in the last upsert.

        Before images have `sign` -1 and after images +1. Any sum over the table can be maintained
        incrementally by adding the signed sum over these rows.
        """
        *previous_versions, latest_version = self._live()
        changes_df = self._scan([latest_version])
        before_df = self._rows_of(changes_df, previous_versions).selectExpr(
            "*", "explode(array(-1, 1)) AS sign"
        )
        signed_df = before_df.unionByName(changes_df.selectExpr("*", "1 AS sign"))
        return self._merge(signed_df, [*self._keys, "sign"])

    def read(self) -> DataFrame:
        """Read the full table, merging only the rows with pending changes where possible."""
        live_versions = self._live()
        if not live_versions or live_versions[-1].kind == "snapshot":
            return self._scan(live_versions)
        if live_versions[0].kind != "snapshot" or self._nullable_keys:
            return self._merged(self._scan(live_versions))
        snapshot_df = self._scan(live_versions[:1])
        changes_df = self._scan(live_versions[1:])
        changed_keys_df = changes_df.select(*self._keys)
        if changes_df.count() > MAX_BROADCAST_KEYS:
            changed_keys_df = without_broadcast(changed_keys_df)
        affected_df = snapshot_df.join(
            changed_keys_df, self._keys, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = snapshot_df.join(changed_keys_df, self._keys, "left_anti")
        return unchanged_df.unionByName(self._merged(affected_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose leading key appears in `keys_df`."""
        return self._merged(self._rows_of(keys_df, self._live()))

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so reads are as fast as plain Parquet."""
        live_versions = self._live()
        if live_versions and live_versions[-1].kind != "snapshot":
            self._write("snapshot", self.read(), self._scan(live_versions).count())

    def _fold(self, live_versions: list[Version]) -> None:
        """Compact the change sets, along with earlier compacted versions no larger than the running total.

        A compacted row is therefore rewritten only when its version at least doubles in size.
        """
        pending = [version for version in live_versions if version.kind != "snapshot"]
        sizes = {
            version: Folder(self._spark, version.path).size()
            for version in live_versions
        }
        if sum(map(sizes.get, pending)) > MAX_CHANGED_FRACTION * sum(sizes.values()):
            self.compact()
            return
        to_compact: list[Version] = []
        while pending and (
            pending[-1].kind == "changes"
            or sizes[pending[-1]] <= sum(map(sizes.get, to_compact))
        ):
            to_compact.insert(0, pending.pop())
        changes_df = self._scan(to_compact)
        self._write(
            f"folded-{to_compact[0].number}",
            self._merged(changes_df),
            changes_df.count(),
        )

    def _live(self) -> list[Version]:
        return get_live_versions(self._versions.committed())

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df, self._keys)

    def _rows_of(self, keys_df: DataFrame, versions: list[Version]) -> DataFrame:
        key = self._keys[0]
        partitioned_versions = [
            version for version in versions if KeyLayout.named_by(version.label)
        ]
        unpartitioned_df = self._scan(
            [version for version in versions if version not in partitioned_versions]
        )
        if not partitioned_versions:
            return unpartitioned_df.join(keys_df.select(key), key, "left_semi")
        ids_df = materialize(keys_df.select(key).distinct(), "wanted-ids")
        candidates_df = union_all(
            [
                unpartitioned_df,
                *(
                    self._folders_of(version).around(ids_df)
                    for version in partitioned_versions
                ),
            ]
        )
        return candidates_df.join(
            (
                ids_df
                if ids_df.count() <= MAX_BROADCAST_IDS
                else without_broadcast(ids_df)
            ),
            key,
            "left_semi",
        )

    def _open(self, version: Version) -> RangePartitionedTable:
        return RangePartitionedTable(
            self._spark,
            version.path,
            self._columns,
            self._keys[0],
            KeyLayout.named_by(version.label),
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self._columns))
        return reader.parquet(
            *(version.path for version in versions), recursiveFileLookup=True
        )

    def _write(self, label: str, df: DataFrame, row_count: int) -> None:
        is_large = (
            self._max_unsorted_rows is not None and row_count > self._max_unsorted_rows
        )
        if is_large and self._columns[self._keys[0]] == "bigint":
            layout = KeyLayout.choose(df, self._keys[0], row_count)
            version = self._versions.reserve(label + layout.suffix)
            layout.write(self._conform(df, version), self._keys, version.path)
        else:
            version = self._versions.reserve(label)
            self._conform(df, version).write.parquet(version.path)
        self._versions.commit(version)
        self._versions.retire_all_but(self._live())

    def _conform(self, df: DataFrame, version: Version) -> DataFrame:
        """Cast `df` to the table's schema, filling missing columns with null."""
        column_exprs = {name: f"`{name}`" for name in df.columns} | {
            REVISION: version.number
        }
        return df.selectExpr(
            *(
                f"cast({column_exprs.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
                for name, sql_type in self._columns.items()
            )
        )
