"""Folder utilities for Hadoop-compatible file systems, and shared scratch space for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_SCOPE_KEY = "airtally.scratch.scope"

# Most columns are high-cardinality IDs and timestamps. Disabling dictionary encoding halves write time at the cost of
# about 10% larger files, and makes file size a better estimate of the memory needed for a broadcast.
PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

# For large fact tables. Adjacent IDs and timestamps are close in value, so Parquet v2 delta encoding stores them well.
COMPACT_OPTIONS = PARQUET_OPTIONS | {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the session's Hadoop configuration. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> Callable[[], object]:
        """Atomically create a small UTF-8 file and return a callback that deletes it.

        An existing file is never overwritten.
        """
        file_system, path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid4().hex}")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")
        return lambda: file_system.delete(path, False)

    def move_to(self, destination: Folder) -> None:
        """Move the folder to ``destination``, which must not already exist."""
        (file_system, path), (_, target) = self._resolve(), destination._resolve()
        file_system.mkdirs(target.getParent())
        if file_system.exists(target) or not file_system.rename(path, target):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A new, uniquely named folder. This is the only kind of folder that the library ever deletes."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)

    @property
    def name(self) -> str:
        """The folder's name within its parent."""
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._resolve()
        file_system.delete(path, True)


class ScratchFolder(ManagedFolder):
    """A new folder under the cluster's shared checkpoint folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        scope_path = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
        super().__init__(
            Folder(spark, scope_path) if scope_path else get_checkpoint_folder(spark),
            "airtally",
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def keep(
        self, df: DataFrame, options: Mapping[str, str] = PARQUET_OPTIONS
    ) -> DataFrame:
        """Materialize ``df`` by writing it to this folder as Parquet and reading it back.

        The result is computed once, survives executor loss, and has size statistics for join planning.
        """
        path = ManagedFolder(self, "rows").path
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch space for lazy downstream reads. Files are not cleaned up outside a ``scratch_scope``."""
    return ScratchFolder(df.sparkSession).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch files under one new folder and delete it on exit. Consume lazy results inside the scope.

    Applies to the current thread and any parallel steps it starts, but not to other users of the session.
    """
    sc = spark.sparkContext
    outer_scope_path = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with ScratchFolder(spark) as scope:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_path)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that all executors reach: ``spark.checkpoint.dir``, or a temporary one for a local session."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Folder(spark, path or _get_local_temp_dir().name)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="airtally-", ignore_cleanup_errors=True)
