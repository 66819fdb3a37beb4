"""File system utilities and fingerprinting for any storage that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is the same on every node."""
        return self._system.makeQualified(self._path).toString()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = [status.getPath().toString() for status in self._matches(pattern)]
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file. Raise FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid4().hex}.pending")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def make_empty(self) -> None:
        """Create this directory. Raise FileExistsError if it exists and is not empty."""
        if self.count("*"):
            raise FileExistsError(f"{self.uri} is not empty")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on the application's internal directories."""
        self._system.delete(self._path, True)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory and delete it when the `with` block exits."""
        temp_dir = self._new_path(self.make_temporary(prefix))
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
            self._system.cancelDeleteOnExit(temp_dir)

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or ()


def content_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's content, independent of row and column order."""
    columns = sorted(df.columns)
    # xxhash64 skips nulls, so add null flags to detect a value swapped with a null in another column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    row_count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{checksum}"


def resolve_load_id(df: DataFrame, load_id: str | None) -> str:
    """Return a load's idempotency key, based on `load_id` if given and on its content otherwise."""
    return content_fingerprint(df) if load_id is None else f"id:{load_id}"


def file_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or rewritten.

    Uses only file metadata; no file is opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([str(path) for path in paths])
    return content_fingerprint(files_df.select("path", "length", "modificationTime"))
