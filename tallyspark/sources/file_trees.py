"""Distributed listing and reading of directory trees with too many files for the driver.

Spark scans hold every file's status on the driver and spend milliseconds opening each file. That
works for large files, but not for millions of small ones. Instead, executors list the folders into
a DataFrame and read small files directly, leaving only the rest to a scan. Storage that Arrow's
filesystems cannot access falls back entirely to Spark's listing and scans.

Functions that run in tasks are closures, so executors do not need to import this module.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.functions.text import percent_decode
from tallyspark.session import session_settings
from tallyspark.sinks.folder import Folder, materialize
from tallyspark.sources.parquet_text import PARQUET_MAGIC

# Files of at least this size use a Spark scan, so they can be split across tasks.
LARGE_FILE_BYTES = 4 << 20

# Up to this many small files are cheap to scan, and a scan can also prune files using filters.
FEW_FILES = 32

_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 64 << 20
_FILES_PER_BATCH = 1000
_BYTES_PER_BATCH = 8 << 20
_ENTRY_SCHEMA = "uri string, size bigint"
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Names that Spark's file listing skips, and characters that Spark escapes in file URIs.
_HIDDEN_NAME_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_URI_ESCAPE_TABLE = {
    code: f"%{code:02X}" for code in (*range(0x21), *b'"#%<>?[\\]^`{|}\x7f')
}


def list_files(root: Folder, *glob_levels: Sequence[str]) -> DataFrame:
    """Recursively list the `uri` and `size` of non-hidden, non-empty files in matching folders.

    Each level holds glob patterns of equal depth, relative to the previous level. Matches are
    repartitioned across tasks after each level, and non-matching folders are not traversed.
    Every action repeats the listing, so materialize the result if it is used more than once.
    """
    if not _is_arrow_accessible(root):
        folder_glob = "/".join(
            "{" + ",".join(patterns) + "}" for patterns in glob_levels
        )
        if not root.has_match(folder_glob):
            return root.spark.createDataFrame([], _ENTRY_SCHEMA)
        files_df = root.spark.read.load(
            (root / folder_glob).path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("_metadata.file_path", "length").toDF("uri", "size")
    entries = _create_root_entry(root)
    for patterns in glob_levels:
        entries = _expand_entries(root, entries, patterns).repartition(
            _get_default_parallelism(root.spark), "uri"
        )
    return _expand_entries(root, entries, None).filter(F.col("size") > 0)


def list_subfolders(root: Folder) -> DataFrame:
    """List the `name` of each non-hidden subfolder. Return no rows if `root` does not exist."""
    if not _is_arrow_accessible(root):
        return root.spark.createDataFrame(
            [(name,) for name in root.subfolders()], "name string"
        )
    folders_df = _expand_entries(root, _create_root_entry(root), ["*"]).filter(
        F.isnull("size")
    )
    return materialize(
        folders_df.select(
            percent_decode(F.substring_index("uri", "/", -1)).alias("name")
        )
    )


def split_files_by_size(
    root: Folder, files_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split a listing into files for `scan_files` and small files repartitioned for direct reads.

    The second result is None if all files should be scanned.
    """
    if not _is_arrow_accessible(root):
        return files_df, None
    is_small = F.col("size") < LARGE_FILE_BYTES
    file_count, total_bytes = (
        files_df.filter(is_small).agg(F.count("*"), F.sum("size")).first()
    )
    if file_count <= FEW_FILES:
        return files_df, None
    parallelism = _get_default_parallelism(root.spark)
    task_waves = (
        1
        + (file_count // _FILES_PER_TASK + total_bytes // _BYTES_PER_TASK)
        // parallelism
    )
    return files_df.filter(~is_small), files_df.filter(is_small).repartition(
        task_waves * parallelism, "uri"
    )


def scan_files(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Scan exactly these Parquet files with Spark, escaping glob characters in their paths."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    # Cap listing parallelism, or Spark launches one task per file just to look up its size.
    with session_settings(
        spark, {_LISTING_PARALLELISM_CONF_KEY: str(_get_default_parallelism(spark))}
    ):
        return spark.read.schema(schema).parquet(*escaped_paths)


def read_small_files(
    root: Folder,
    files_df: DataFrame,
    schema: StructType,
    convert: Callable[[pa.Table], pa.Table],
    skip_other_formats: bool = False,
) -> DataFrame:
    """Read the listed Parquet files with Arrow, adding `row_no` and any extra listing columns.

    Args:
        convert: Converts source columns to `schema`. Receives the columns whose lowercase names
            are in `schema`, batched across files with the same column types.
        skip_other_formats: Skip files with neither a Parquet extension nor Parquet magic bytes.
            Any other unreadable file fails the job.
    """
    arrow_uri = _to_arrow_uri(root)
    prefix_length = len(_to_spark_uri(root))
    files_df = files_df.drop("size")

    def read_file_batches(fs: FileSystem, path: str) -> Iterator[pa.RecordBatch]:
        try:
            with fs.open_input_file(path) as file:
                content = file.read()
            is_parquet = path.endswith(".parquet") or content.startswith(PARQUET_MAGIC)
            if skip_other_formats and not is_parquet:
                return
            parquet_file = pq.ParquetFile(
                pa.BufferReader(content), coerce_int96_timestamp_unit="us"
            )
            column_names = [
                name
                for name in parquet_file.schema_arrow.names
                if name.lower() in schema.names
            ]
            yield from parquet_file.iter_batches(
                columns=column_names, use_threads=False
            )
        except (pa.ArrowException, OSError) as error:
            raise OSError(f"cannot read {path}: {error}") from error

    def convert_buffer(
        listing: pa.RecordBatch, buffer: list[tuple]
    ) -> Iterator[pa.RecordBatch]:
        entries_by_schema: dict[bytes, list[tuple]] = {}
        for entry in buffer:
            entries_by_schema.setdefault(
                entry[-1].schema.serialize().to_pybytes(), []
            ).append(entry)
        for group in entries_by_schema.values():
            file_indices, row_offsets, batches = zip(*group)
            row_counts = np.array([len(batch) for batch in batches])
            index_shifts = np.repeat(
                row_offsets - (np.cumsum(row_counts) - row_counts), row_counts
            )
            table = convert(pa.Table.from_batches([pa.concat_batches(batches)]))
            table = table.append_column(
                "row_no", pa.array(np.arange(len(table)) + index_shifts, pa.int32())
            )
            for name in listing.drop_columns("uri").column_names:
                table = table.append_column(
                    name, listing[name].take(np.repeat(file_indices, row_counts))
                )
            yield from table.to_batches()

    def read_partition(
        listing_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(arrow_uri)
        for listing in listing_batches:
            buffer, buffered_bytes = [], 0
            for file_index, uri in enumerate(listing["uri"].to_pylist()):
                row_offset = 0
                for batch in read_file_batches(
                    fs, base_path + unquote(uri[prefix_length:])
                ):
                    buffer.append(
                        (file_index, row_offset, batch.replace_schema_metadata())
                    )
                    row_offset += len(batch)
                    buffered_bytes += batch.get_total_buffer_size()
                    if (
                        len(buffer) >= _FILES_PER_BATCH
                        or buffered_bytes >= _BYTES_PER_BATCH
                    ):
                        yield from convert_buffer(listing, buffer)
                        buffer, buffered_bytes = [], 0
            yield from convert_buffer(listing, buffer)

    output_fields = [
        *schema,
        *StructType.fromDDL("row_no int"),
        *files_df.drop("uri").schema,
    ]
    return files_df.mapInArrow(read_partition, StructType(output_fields))


def _expand_entries(
    root: Folder, entries: DataFrame, patterns: Sequence[str] | None
) -> DataFrame:
    """Expand entries to their glob matches, or recursively to all files if `patterns` is None.

    An entry with a null `size` is a folder.
    """
    arrow_uri = _to_arrow_uri(root)
    spark_uri = _to_spark_uri(root)
    split_patterns = [pattern.split("/") for pattern in patterns or ()]

    def list_visible_entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
        for entry in fs.get_file_info(FileSelector(folder, allow_not_found=True)):
            if entry.type != FileType.NotFound and not _HIDDEN_NAME_PATTERN.fullmatch(
                entry.base_name
            ):
                yield entry

    def match_globs(
        fs: FileSystem, path: str, size: int | None, split_patterns: list
    ) -> Iterator[tuple]:
        if [] in split_patterns:
            yield path, size
        elif split_patterns and size is None:
            for entry in list_visible_entries(fs, path):
                remaining = [
                    segments[1:]
                    for segments in split_patterns
                    if fnmatchcase(entry.base_name, segments[0])
                ]
                yield from match_globs(fs, entry.path, entry.size, remaining)

    def walk_files(fs: FileSystem, path: str, size: int | None) -> Iterator[tuple]:
        if size is not None:
            yield path, size
        else:
            for entry in list_visible_entries(fs, path):
                yield from walk_files(fs, entry.path, entry.size)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(arrow_uri)
        schema = pa.schema({"uri": pa.string(), "size": pa.int64()})
        uris = []
        sizes = []
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            args = (
                fs,
                base_path + unquote(entry["uri"][len(spark_uri) :]),
                entry["size"],
            )
            for path, size in (
                walk_files(*args)
                if patterns is None
                else match_globs(*args, split_patterns)
            ):
                uris.append(
                    spark_uri + path[len(base_path) :].translate(_URI_ESCAPE_TABLE)
                )
                sizes.append(size)
                if len(uris) >= _FILES_PER_BATCH:
                    yield pa.record_batch([uris, sizes], schema)
                    uris, sizes = [], []
        yield pa.record_batch([uris, sizes], schema)

    return entries.mapInArrow(expand_partition, _ENTRY_SCHEMA)


def _is_arrow_accessible(root: Folder) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(_to_arrow_uri(root))
        return fs.get_file_info(base_path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _create_root_entry(root: Folder) -> DataFrame:
    single_row_df = root.spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.lit(_to_spark_uri(root)).alias("uri"),
        F.lit(None).cast("bigint").alias("size"),
    )


def _to_spark_uri(root: Folder) -> str:
    """Return the folder URI in the format Spark uses for `_metadata.file_path`."""
    return root.full_path().translate(_URI_ESCAPE_TABLE)


def _to_arrow_uri(root: Folder) -> str:
    """Return the folder URI in the format Arrow expects."""
    return quote(root.full_path(), safe="/:@")


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
