"""Versioned output tables with atomic commits.

Overwriting a folder in place corrupts the table if the job fails mid-write. Instead, Spark writes
each change to a new `version=...` folder, and a small commit file then records which folders make
up the table. Readers use the latest commit, so partial writes are never visible. Nothing is ever
deleted; `unused_folders` lists what a retention policy may remove. Only one writer per table is
supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sinks.folder import Folder

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_cols)


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. Folder paths look like `version=v00000002-1a2b3c4d/day=2025-03-01`."""

    number: int = 0
    version: str = ""
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    progress: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored in a folder, optionally partitioned by one or more columns.

    Attributes:
        keep_order: Preserve the input row order. Otherwise partitioned data is rebalanced first,
            which writes one file per small partition and splits large ones across tasks.
    """

    folder: Folder
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keep_order: bool = False

    def exists(self) -> bool:
        return _find_latest_commit_number(self._commits) > 0

    def progress(self) -> str | None:
        """Return the progress marker last committed with the data, used to resume processing."""
        return self._latest().progress

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        latest = self._latest()
        return self._read(latest, latest.folders)

    def read_or(self, default_df: DataFrame) -> DataFrame:
        return self.read() if self.exists() else default_df

    def read_last_write(self) -> DataFrame:
        """Read only the partitions written by the latest commit."""
        latest = self._latest()
        return self._read(
            latest, [f for f in latest.folders if f.startswith(latest.version)]
        )

    def current_folders(self) -> list[str]:
        """Return the data folder paths of the current snapshot."""
        return [(self.folder / name).path for name in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned version folders, excluding possible in-progress writes."""
        latest = self._latest()
        active_versions = {name.split("/")[0] for name in latest.folders}
        first_prefix = _format_version_prefix(1)
        next_prefix = _format_version_prefix(latest.number + 1)
        candidates = (
            name for name in self.folder.names() if first_prefix < name < next_prefix
        )
        return [
            (self.folder / name).path
            for name in candidates
            if name not in active_versions
        ]

    def replace(self, df: DataFrame, progress: str | None = None) -> StoredTable:
        """Overwrite the entire table with `df`."""
        return self._write(df, self._latest(), [], progress)

    def replace_partitions(
        self,
        df: DataFrame,
        also: Iterable[object] | DataFrame = (),
        progress: str | None = None,
    ) -> StoredTable:
        """Overwrite the partitions present in `df` and keep all others.

        Args:
            also: Additional partitions to overwrite, even if that leaves them empty. Either values
                of the single partition column, or a DataFrame with rows in those partitions.
        """
        latest = self._latest()
        if not isinstance(also, DataFrame):
            cleared_partitions = {(str(value),) for value in also}
        else:
            cleared_partitions = self._partitions_of(also) if latest.folders else set()
        retained_folders = [
            name
            for name in latest.folders
            if _parse_partition_values(name) not in cleared_partitions
        ]
        return self._write(df, latest, retained_folders, progress)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        resolve_conflicts: Callable[[DataFrame], DataFrame] | None = None,
        progress: str | None = None,
    ) -> StoredTable:
        """Upsert `df`, which must have one row per key, rewriting only the affected partitions.

        Args:
            keys: Columns that uniquely identify a row. Must include the partition columns.
            resolve_conflicts: Reduces the union of the new rows and the matching stored rows to
                one row per key. By default, the new row replaces the stored one.
        """
        if not set(self.partition_by) <= set(keys):
            raise ValueError(
                f"the keys {keys} do not fix the partition {self.partition_by}"
            )
        latest = self._latest()
        if not latest.folders:
            return self._write(df, latest, [], progress)

        new_df = df.persist().alias("new")
        try:
            affected_partitions = self._partitions_of(new_df)
            folders = [
                name
                for name in latest.folders
                if _parse_partition_values(name) in affected_partitions
            ]
            stored_df = self._read(latest, folders).alias("stored")
            join_condition = F.expr(
                " AND ".join(f"stored.`{key}` <=> new.`{key}`" for key in keys)
            )
            unchanged_df = stored_df.join(new_df, join_condition, "anti")
            if resolve_conflicts:
                new_df = resolve_conflicts(
                    stored_df.join(new_df, join_condition, "semi").unionByName(new_df)
                )
            return self._write(
                unchanged_df.unionByName(new_df), latest, latest.folders, progress
            )
        finally:
            df.unpersist()

    @property
    def _commits(self) -> Folder:
        return self.folder / "_commits"

    def _latest(self) -> _Commit:
        commits_dir = self._commits
        if commit_number := _find_latest_commit_number(commits_dir):
            return _Commit(
                **json.loads(
                    commits_dir.read_text(_format_commit_filename(commit_number))
                )
            )
        return _Commit()

    def _partitions_of(self, df: DataFrame) -> set[tuple[str, ...]]:
        """Return the distinct partition values, collecting only one row per partition."""
        if not self.partition_by:
            return {()}
        partition_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in self.partition_by
        ]
        return {tuple(row) for row in df.select(partition_cols).distinct().collect()}

    def _read(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        spark = self.folder.spark
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.file_format).schema(schema)
        paths = [(self.folder / name).path for name in folders]
        df = reader.options(basePath=self.folder.path, **self.options).load(paths)
        return df.select([f"`{name}`" for name in schema.names])

    def _write(
        self,
        df: DataFrame,
        latest: _Commit,
        retained_folders: Sequence[str],
        progress: str | None,
    ) -> StoredTable:
        """Write and commit a new version. Its partitions supersede any matching retained ones."""
        commit_number = latest.number + 1
        version = _format_version_prefix(commit_number) + uuid.uuid4().hex[:8]
        if self.partition_by and not self.keep_order:
            df = _rebalance_partitions(df, self.partition_by)
        writer = df.write.format(self.file_format).options(**self.options)
        writer.partitionBy(*self.partition_by).save((self.folder / version).path)

        new_folders = [version]
        for _ in self.partition_by:
            new_folders = [
                f"{parent}/{name}"
                for parent in new_folders
                for name in (self.folder / parent).names()
            ]
        folder_by_partition = {
            _parse_partition_values(name): name
            for name in (*retained_folders, *new_folders)
        }
        folders = [
            folder_by_partition[partition] for partition in sorted(folder_by_partition)
        ]
        commit = _Commit(
            commit_number,
            version,
            df.schema.jsonValue(),
            folders,
            progress or latest.progress,
        )
        self._commits.add_text(
            _format_commit_filename(commit_number), json.dumps(asdict(commit))
        )
        log.info("wrote %s", (self.folder / version).path)
        return self


def _format_commit_filename(commit_number: int) -> str:
    return f"{commit_number:012d}.json"


def _find_latest_commit_number(commits_dir: Folder) -> int:
    """Return the latest commit number, or 0 if there are no commits.

    Commit numbers are consecutive, so an exponential search avoids listing a long history.
    """

    def has_no_successor(commit_number: int) -> bool:
        return not commits_dir.has_file(_format_commit_filename(commit_number + 1))

    if has_no_successor(0):
        # The table is new, or its oldest commits have been cleaned up.
        return max(
            (int(name.removesuffix(".json")) for name in commits_dir.names()), default=0
        )
    upper_bound = 1
    while not has_no_successor(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, lo=upper_bound // 2 + 1, key=has_no_successor
    )


def _format_version_prefix(commit_number: int) -> str:
    return f"version=v{commit_number:08d}-"


def _rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle so each small partition goes to one task and large ones are split across tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_by)
    # Without AQE (e.g. stateful streams) the hint is ignored and every task writes to every folder.
    return df.repartitionByRange(*partition_by, F.hash(*df.columns))


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    """Parse partition values from a folder path as strings. Nulls become empty strings."""
    values = (segment.split("=", 1)[1] for segment in folder.split("/")[1:])
    return tuple("" if value == NULL_PARTITION else unquote(value) for value in values)
