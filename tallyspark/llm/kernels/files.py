"""Read and write binary files in shared storage from Spark tasks, using Arrow filesystems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark path, which is URI-like but unescaped."""
    if ":/" not in path:
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(quote(path, safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if multiple task attempts write to the same path."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
