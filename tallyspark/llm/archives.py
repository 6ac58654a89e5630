"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Tasks stream one file at a time, so memory usage depends only on the largest record. Payloads are
never shuffled: the first pass extracts digests, Spark selects an original record per digest, and
the second pass rewrites each file, replacing duplicate captures with revisit records.

Null and duplicate paths are dropped, and empty input produces no archives. Empty payloads are
deduplicated like any other. Null ranks sort lowest, and ties are broken by the highest record ID.
A non-ARC file fails the job; corrupt bytes within an ARC file are counted, and incomplete records
are marked as truncated. Columns other than `path` are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.llm.frames import stored
from tallyspark.llm.kernels import warc_format
from tallyspark.llm.kernels.arc_format import ArcReader
from tallyspark.llm.kernels.files import new_file, open_file
from tallyspark.operators.frames import (
    get_top_row_per_key,
    salted_join,
    get_shuffle_partitions,
)
from tallyspark.sinks.folder import Folder

# Maps record metadata columns to their WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in ("path", *_FIELD_COLUMNS, "http_headers")),
        "payload_bytes long",
    ]
)
_MANIFEST_SCHEMA = "path string, arc_path string, n_records long, n_revisits long, unreadable_bytes long"

_ROWS_PER_BATCH = 1000
_BYTES_PER_BATCH = 1 << 24


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.arc*"
) -> DataFrame:
    """Recursively list the `path` of each file under `folder` that matches the glob pattern."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(folder).select("path")


def convert_to_warc(
    arc_files: DataFrame,
    folder: str,
    rank: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> DataFrame:
    """Convert the plain or gzipped ARC file at each `path` to a `.warc.gz` in an empty folder.

    Args:
        rank: Ranking expression over the `read_warc` columns. Among responses with the same
            payload, the highest-ranked one stores it. Defaults to the earliest capture.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.

    Returns:
        The new `folder/manifest` table, which is written last. It has one row per file, with
        `path`, `arc_path`, `n_records`, `n_revisits` and `unreadable_bytes`.
    """

    def read_metadata(file: dict) -> Iterator[dict]:
        with _open_archive(file["path"]) as stream:
            for record in ArcReader(stream):
                yield _record_to_row(
                    warc_format.from_arc(record, file["path"]), file["path"]
                )

    def convert_file(file: dict) -> Iterator[dict]:
        originals = dict(file["originals"] or ())
        path = f"{folder}/{_build_warc_filename(file['path'])}"
        n_records = 0
        with _open_archive(file["path"]) as stream, new_file(path) as output:
            reader = ArcReader(stream)
            for n_records, arc_record in enumerate(reader, start=1):
                record = warc_format.from_arc(arc_record, file["path"])
                if original := originals.get(record.fields["WARC-Record-ID"]):
                    record = record.as_revisit_of(original)
                # Write each record as a separate gzip member to allow indexed random access.
                output.write(
                    gzip.compress(record.to_bytes(), compression_level, mtime=0)
                )
        yield {
            "path": path,
            "arc_path": file["path"],
            "n_records": n_records,
            "n_revisits": len(originals),
            "unreadable_bytes": reader.unreadable_bytes,
        }

    if Folder(arc_files.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    files = stored(_distinct_paths(arc_files))
    responses = _map_files(files, read_metadata, _RECORD_SCHEMA).where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    rank = -F.unix_seconds(F.to_timestamp("date")) if rank is None else rank
    conversion_plan = files.join(
        _find_revisit_originals(responses, rank), "path", "left"
    )
    _map_files(conversion_plan, convert_file, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return arc_files.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/manifest"
    )


def read_warc(warc_files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the WARC files at `path` as one row per record, validating lengths and block digests.

    The columns are `path`, `record_id`, `record_type`, `url`, `date`, `payload_digest`,
    `refers_to`, `http_headers`, `payload_bytes` and, if `with_payloads` is true, `payload`.
    Revisit records have no payload.
    """

    def read_file(file: dict) -> Iterator[dict]:
        with _open_archive(file["path"]) as stream:
            for record in warc_format.read_records(stream):
                row = _record_to_row(record, file["path"])
                yield row | {"payload": record.payload} if with_payloads else row

    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payloads else _RECORD_SCHEMA
    return _map_files(_distinct_paths(warc_files), read_file, schema)


def _find_revisit_originals(responses: DataFrame, rank: Column) -> DataFrame:
    """Build an `originals` map per `path`, from duplicate record IDs to their original records."""
    ref_cols = ["record_id", "url", "date"]
    captures = stored(
        responses.select("path", "payload_digest", *ref_cols, rank.alias("priority"))
    )
    top_captures = get_top_row_per_key(
        captures,
        ["payload_digest"],
        ["priority", "record_id"],
        ref_cols,
        F.count("*").alias("n"),
    )
    originals = top_captures.where(F.col("n") > 1).select(
        "payload_digest", F.struct(*ref_cols).alias("original")
    )
    entries = F.collect_list(F.struct("record_id", "original"))
    return (
        salted_join(captures, originals, ["payload_digest"], "record_id", "inner")
        .where(F.col("record_id") != F.col("original.record_id"))
        .groupBy("path")
        .agg(F.map_from_entries(entries).alias("originals"))
    )


def _distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").dropna().distinct()


def _map_files(
    files: DataFrame, process_file: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Distribute files evenly across tasks and stream each file's output rows in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in process_file(file):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if len(rows) >= _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.repartition(get_shuffle_partitions(files)).mapInArrow(
        process_partition, schema
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path}: {error}") from error


def _record_to_row(record: warc_format.WarcRecord, path: str) -> dict:
    return {
        column: record.fields.get(field) for column, field in _FIELD_COLUMNS.items()
    } | {
        "path": path,
        "http_headers": record.http_headers.decode("latin-1"),
        "payload_bytes": len(record.payload),
    }


def _build_warc_filename(arc_path: str) -> str:
    """Build a filename with a hash of the full path, since crawls reuse names across folders."""
    stem = posixpath.basename(arc_path).removesuffix(".gz").removesuffix(".arc")
    return f"{stem}-{hashlib.sha1(arc_path.encode()).hexdigest()[:16]}.warc.gz"
