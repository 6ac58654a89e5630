"""File format for compressed token ids.

The token ids of all documents are concatenated and split into fixed-length blocks. The file starts
with the blocks, each with a 4-byte length prefix. These are followed by an index with one entry per
document, then a trailer with the index offset, the index CRC-32 and the magic bytes. All numbers
are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from tallyspark.llm.kernels.arrays import lengths_to_bounds, size_limited_slices
from tallyspark.llm.kernels.batches import CHUNK_BYTES, to_binary_array
from tallyspark.llm.kernels.context_mixing import (
    ID_TYPE,
    BlockGroup,
    iter_decoded_blocks,
)

BLOCK_IDS = 8192

# Number of blocks encoded or decoded in parallel. Affects speed and memory, but not file contents.
LANES = 1024

_MAGIC = b"TOKMIX01"
_TRAILER_FORMAT = "<QI8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


class TokenWriter:
    """Streaming writer for tokenized documents. Call `finish` to finalize the file."""

    def __init__(
        self, stream: pa.NativeFile, block_ids: int = BLOCK_IDS, lanes: int = LANES
    ):
        self._stream = stream
        self._lanes = lanes
        self._group = BlockGroup(lanes, block_ids)
        self._pending = np.empty(block_ids, dtype=ID_TYPE)
        self._filled = 0
        self._index = bytearray()
        self.n_documents = self.n_tokens = self.n_bytes = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        entries = np.empty(len(doc_ids), dtype=_INDEX_ENTRY)
        entries["doc_id"], entries["n_tokens"] = (
            doc_ids.fill_null(0).to_numpy(),
            token_counts,
        )
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._index += entries.tobytes()
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        while len(ids):
            chunk = ids[: len(self._pending) - self._filled]
            self._pending[self._filled : self._filled + len(chunk)] = chunk
            self._filled, ids = self._filled + len(chunk), ids[len(chunk) :]
            if self._filled == len(self._pending):
                self._end_block()

    def finish(self) -> None:
        if self._filled:
            self._end_block()
        if len(self._group):
            self._write_blocks()
        trailer = struct.pack(
            _TRAILER_FORMAT, self.n_bytes, zlib.crc32(self._index), _MAGIC
        )
        self._write(self._index + trailer)

    def _end_block(self) -> None:
        self._group.add(self._pending[: self._filled])
        self._filled = 0
        if len(self._group) == self._lanes:
            self._write_blocks()

    def _write_blocks(self) -> None:
        for block in self._group.encode():
            self._write(len(block).to_bytes(4, "little") + block)

    def _write(self, data: bytes) -> None:
        self.n_bytes += self._stream.write(data)


def read_documents(file: pa.NativeFile, lanes: int = LANES) -> Iterator[pa.RecordBatch]:
    """Yield batches of `doc_id`, `start` (token offset in the file), `n_tokens` and 32-bit `ids`.

    Each batch holds at most `CHUNK_BYTES` of ids, except that a larger document is yielded unsplit
    in its own batch.
    """
    index_offset, index = _read_index(file)
    bounds = lengths_to_bounds(index["n_tokens"])
    blocks = _decode_in_batches(_blocks(file, index_offset), lanes)
    remainder = np.zeros(0, dtype=ID_TYPE)
    for rows in size_limited_slices(bounds, CHUNK_BYTES // ID_TYPE.itemsize):
        entries = index[rows]
        batch_bounds = lengths_to_bounds(index["n_tokens"][rows])
        parts = [remainder]
        n_missing = batch_bounds[-1] - len(remainder)
        while n_missing > 0:
            if (block := next(blocks, None)) is None:
                raise ValueError("a token file's blocks do not add up to its index")
            parts.append(block)
            n_missing -= len(block)
        ids, remainder = np.split(np.concatenate(parts), [batch_bounds[-1]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": bounds[rows],
                "n_tokens": np.diff(batch_bounds),
                "ids": to_binary_array(ids, batch_bounds),
            }
        )
    if len(remainder) or next(blocks, None) is not None:
        raise ValueError("a token file's blocks do not add up to its index")


def _decode_in_batches(blocks: Iterator[bytes], lanes: int) -> Iterator[np.ndarray]:
    for first_block in blocks:
        yield from iter_decoded_blocks(chain([first_block], islice(blocks, lanes - 1)))


def _read_index(file: pa.NativeFile) -> tuple[int, np.ndarray]:
    index_end = file.size() - _TRAILER_BYTES
    if index_end >= 0:
        offset, checksum, magic = struct.unpack(
            _TRAILER_FORMAT, file.read_at(_TRAILER_BYTES, index_end)
        )
        if magic == _MAGIC and offset <= index_end:
            index = file.read_at(index_end - offset, offset)
            if zlib.crc32(index) == checksum:
                return offset, np.frombuffer(index, dtype=_INDEX_ENTRY)
    raise ValueError("a token file is cut off or its index is damaged")


def _blocks(file: pa.NativeFile, end_offset: int) -> Iterator[bytes]:
    stream = pa.BufferedInputStream(file.get_stream(0, end_offset), 1 << 20)
    while length_prefix := stream.read(4):
        yield stream.read(min(int.from_bytes(length_prefix, "little"), end_offset))
