"""Atomic replacement of Parquet data, so that readers never see a partial write.

Each write goes to a new numbered directory and is committed by creating an empty marker file next to
it. A job that fails mid-write leaves a directory without a marker, which readers ignore. A table
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.errors import MissingInputError
from tillworks.filesystem import Folder
from tillworks.schemas import Columns, to_ddl

_ENTRY = re.compile(r"(?P<number>\d{8,})-(?P<label>[\w-]+)(?P<marker>\.committed)?")

# Minimum time a superseded version is retained, so that in-flight reads can finish.
RETENTION = timedelta(hours=6)


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    root: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.label}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def kind(self) -> str:
        return self.label.partition("-")[0]


def get_live_versions(committed: Iterable[Version]) -> list[Version]:
    """Return the versions that make up the table's current contents.

    `changes` and `messages` versions are incremental. `folded-<number>` is a compaction of the versions
    from that number onward. Any other version supersedes all earlier ones.
    """
    live: list[Version] = []
    for version in committed:
        if version.kind == "folded":
            compacted_from = int(version.label.split("-")[1])
            live = [
                v for v in live if v.kind == "snapshot" or v.number < compacted_from
            ]
        elif version.kind not in ("changes", "messages"):
            live = []
        live.append(version)
    return live


class VersionedFolder:
    """Manages the numbered versions stored under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._folder = Folder(spark, path)
        self._written: set[Version] = set()
        self._superseded_at: dict[Version, float] = {}

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(
            Version(int(entry["number"]), entry["label"], self.path)
            for entry in self._entries()
            if entry["marker"]
        )

    def latest(self) -> Version:
        versions = self.committed()
        if not versions:
            raise MissingInputError(f"Nothing is stored at {self.path}.")
        return versions[-1]

    def reserve(self, label: str) -> Version:
        """Return the next version, numbered after all committed and uncommitted ones."""
        max_number = max((int(entry["number"]) for entry in self._entries()), default=0)
        return Version(max_number + 1, label, self.path)

    def commit(self, version: Version) -> None:
        self._folder.create(f"{version.name}.committed")
        self._written.add(version)

    def retire_all_but(self, retained: Collection[Version]) -> None:
        """Delete this instance's versions that are not in `retained` and have been superseded for `RETENTION`.

        Versions written by other runs are never deleted.
        """
        now = time.monotonic()
        for version in self._written.difference(retained):
            if (
                now - self._superseded_at.setdefault(version, now)
                >= RETENTION.total_seconds()
            ):
                self._folder.remove(f"{version.name}.committed")
                self._folder.remove(version.name)
                self._written.remove(version)
                del self._superseded_at[version]

    def superseded(self, retention: timedelta = RETENTION) -> list[Version]:
        """Return the versions, from any run, that have been superseded for at least `retention`."""
        cutoff = time.time() - retention.total_seconds()
        committed = self.committed()
        before_cutoff = list(
            takewhile(
                lambda v: self._folder.changed_at(f"{v.name}.committed") <= cutoff,
                committed,
            )
        )
        # A stream that retries its last batch needs the version preceding that batch.
        retry_base = [
            version for version in committed if version.label != committed[-1].label
        ][-1:]
        return sorted(
            set(before_cutoff) - {*get_live_versions(before_cutoff), *retry_base}
        )

    def _entries(self) -> list[re.Match]:
        return [
            entry for name in self._folder.names() if (entry := _ENTRY.fullmatch(name))
        ]


class SnapshotTable:
    """A table that is fully overwritten on each write, such as a mart, a view or small streaming state.

    If `columns` is given, reads return an empty DataFrame until the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns | None = None
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._schema: StructType | str | None = (
            None if columns is None else to_ddl(columns)
        )

    def exists(self) -> bool:
        return bool(self._versions.committed())

    def read(self) -> DataFrame:
        return self._read(self._versions.committed())

    def read_before(self, batch_id: str) -> DataFrame:
        """Read the snapshot preceding a micro-batch, even if that batch is being retried."""
        return self._read(self._versions_before(batch_id))

    def replace(
        self, df: DataFrame, batch_id: str | None = None, *, unless_empty: bool = False
    ) -> None:
        """Overwrite the table. With `unless_empty`, an empty `df` leaves any existing snapshot in place."""
        version = self._versions.reserve(batch_id or "rows")
        df.write.parquet(version.path)
        self._schema = self._schema or df.schema
        if unless_empty and self.exists() and self._read([version]).isEmpty():
            return
        self._versions.commit(version)
        self._versions.retire_all_but([version, *self._versions_before(batch_id)[-1:]])

    def _versions_before(self, batch_id: str | None) -> list[Version]:
        return [
            version
            for version in self._versions.committed()
            if version.label != batch_id
        ]

    def _read(self, versions: list[Version]) -> DataFrame:
        paths = [version.path for version in versions[-1:]]
        if self._schema is not None:
            return self._spark.read.schema(self._schema).parquet(*paths)
        if not paths:
            raise MissingInputError(f"Nothing is stored at {self._versions.path}.")
        return self._spark.read.parquet(*paths)
