"""File operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage backend that Spark can write to.
"""

from __future__ import annotations

from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._java = partial(getattr, spark._jvm)
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._store = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._store.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the immediate child files and directories."""
        if not self.exists():
            return []
        # Join the paths in the JVM: one Py4J call per entry takes seconds for a large listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._store.listStatus(self._location)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of the data under this path."""
        return self._store.getContentSummary(self._location).getLength()

    def changed_at(self, name: str) -> float:
        """Return a child's modification time in seconds since the Unix epoch."""
        return self._store.getFileStatus(self._child(name)).getModificationTime() / 1000

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if another writer has already created it."""
        stream = self._store.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Delete a child recursively. Callers must only pass names they created in the current run."""
        self._store.delete(self._child(name), True)

    def create_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the Spark application exits."""
        child = self._child(name)
        if self._store.exists(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._store.mkdirs(child)
        self._store.deleteOnExit(child)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._location, name)
