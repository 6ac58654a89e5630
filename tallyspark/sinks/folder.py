"""Folder utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path wrapper providing file operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def has_file(self, name: str) -> bool:
        return self._file_system.isFile((self / name)._hadoop_path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._hadoop_path))

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def depth(self) -> int:
        """Return the folder's depth relative to the file system root."""
        return self._file_system.makeQualified(self._hadoop_path).depth()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        return _get_visible_names(self._entries())

    def subfolders(self) -> list[str]:
        """Return sorted non-hidden subfolder names."""
        return _get_visible_names(
            entry for entry in self._entries() if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    @contextmanager
    def opened(self, name: str) -> Iterator[tuple[int, Callable[[int, int], bytes]]]:
        """Open a file and yield its size and a function that reads `length` bytes at `offset`."""
        path = (self / name)._hadoop_path
        stream = self._file_system.open(path)

        def read_at(length: int, offset: int) -> bytes:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))

        try:
            yield self._file_system.getFileStatus(path).getLen(), read_at
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_path = (self / f"_draft-{uuid.uuid4().hex}")._hadoop_path
        target_path = (self / name)._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self.path}/{name}")

    def _entries(self) -> Iterable:
        return self._file_system.listStatus(self._hadoop_path) if self.exists() else ()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


def _get_visible_names(entries: Iterable) -> list[str]:
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def new_run_folder(spark: SparkSession) -> Folder:
    """Return a unique folder under the cluster's shared checkpoint directory.

    Falls back to a temporary directory only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"tallyspark-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory as Parquet and read it back.

    This computes it once and truncates its lineage in a way that survives executor loss. Unlike a
    checkpoint, it also lets downstream steps prune columns and plan joins by the actual data size.
    """
    spark = df.sparkSession
    path = new_run_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
