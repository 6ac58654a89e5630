"""Tokenize documents into compressed binary files for training, and read those files back.

Documents are range-partitioned by id. Each task streams one partition through the tokenizer and a
context-mixing range coder into a single file, so reading the files in name order yields the corpus
in `doc_id` order. A manifest, written last, records each file's global token offset.

Null or empty text is encoded as just the end-of-document token. Every row is written, including
duplicates. Null ids sort last, and ties are broken by a hash of the text. Empty input produces an
empty manifest. Columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.frames import stored, with_exclusive_prefix_sum
from tallyspark.llm.kernels.batches import releasing_memory, iter_text_chunks
from tallyspark.llm.kernels.context_mixing import MAX_BLOCK_IDS
from tallyspark.llm.kernels.files import new_file, open_file
from tallyspark.llm.kernels.token_format import BLOCK_IDS, TokenWriter, read_documents
from tallyspark.llm.kernels.tokenization import Encoder
from tallyspark.sinks.folder import Folder

# Minimum text size that justifies the overhead of a separate file and task.
_MIN_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenFormat:
    """Tokenizer and file layout settings.

    Attributes:
        tokenizer_file: Path to a `tokenizers` library definition. Only needed on the driver.
        end_id: End-of-document token id, appended to each document.
        block_ids: Number of tokens per block, the unit of decoding and checksumming.
        file_text_bytes: Target input text size per file. Files are smaller if cores would
            otherwise be idle.
    """

    tokenizer_file: str
    end_id: int = 2
    block_ids: int = BLOCK_IDS
    file_text_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if not 0 < self.block_ids <= MAX_BLOCK_IDS:
            raise ValueError(f"a block must have 1 to {MAX_BLOCK_IDS} ids")


def write_token_files(
    docs: DataFrame, folder: str, token_format: TokenFormat
) -> DataFrame:
    """Write token files to `folder`, which must be new or empty, and return the manifest.

    The manifest lists each file's `name`, `n_documents`, `n_tokens`, `n_bytes` and `start`, its
    global token offset.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(token_format.tokenizer_file).read_text("utf-8")
    )

    @releasing_memory
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        # A chunk keeps its whole batch in memory, so hold no reference to it after processing.
        chunks = chain(iter([first_chunk]), chunks)
        del first_chunk
        encoder = Encoder(tokenizer_json.value)
        file_name = f"part-{TaskContext.get().partitionId():08d}.tok"
        with new_file(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, token_format.block_ids)
            for chunk in chunks:
                token_ids, counts = encoder.encode(chunk["text"])
                writer.add(
                    chunk["doc_id"],
                    np.insert(token_ids, counts.cumsum(), token_format.end_id),
                    counts + 1,
                )
            writer.finish()
        totals = {
            name: [getattr(writer, name)]
            for name in ("n_documents", "n_tokens", "n_bytes")
        }
        yield pa.record_batch({"name": [file_name]} | totals)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    (text_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    min_partitions = min(
        spark.sparkContext.defaultParallelism, text_bytes // _MIN_FILE_BYTES + 1
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    file_stats = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(
            max(math.ceil(text_bytes / token_format.file_text_bytes), min_partitions),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "name string, n_documents bigint, n_tokens bigint, n_bytes bigint",
        )
    )
    manifest = with_exclusive_prefix_sum(
        stored(file_stats), F.col("name"), F.col("n_tokens"), "start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and token `ids`
    as little-endian unsigned 32-bit integers. A corrupt file fails the job."""

    @releasing_memory
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['name']}") as file:
                for doc_batch in read_documents(file):
                    yield doc_batch.set_column(
                        1, "start", pc.add(doc_batch["start"], entry["start"])
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    return manifest.repartitionByRange(max(manifest.count(), 1), "name").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
