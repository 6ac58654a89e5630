"""Read ARC files, the web archive format that preceded WARC.

A file starts with a `filedesc://` record that declares the version. Each record consists of a
header line followed by content. Header fields vary by version but always end with the content
length in bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Legacy crawlers left spaces in URLs and content types, so match fields by pattern.
_LEADING_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{8,17}) (?P<content_type>.*?)"
)
_VERSION_2_FIELDS_PATTERN = (
    r" (?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
)
_LENGTH_PATTERN = r" (?P<length>[0-9]+)\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(
        _LEADING_FIELDS_PATTERN + _VERSION_2_FIELDS_PATTERN + _LENGTH_PATTERN
    ),
}
_READ_CHUNK_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """A parsed ARC record.

    Attributes:
        offset: Byte offset of the header in the uncompressed file.
        checksum: Checksum recorded by the crawler (version 2 only).
        is_cut_off: Whether the content was truncated by EOF before its declared length.
    """

    offset: int
    url: str
    ip: str
    fetched_at: datetime
    content_type: str
    checksum: str | None
    content: bytes
    is_cut_off: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")


class ArcReader:
    """Streaming ARC reader that holds one record in memory at a time.

    If a record's declared length is wrong, reading resumes at the next valid header line. Skipped
    bytes are counted in `unreadable_bytes`. Concatenated ARC files are supported.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.unreadable_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = None, 0
        while line := self._stream.readline(_READ_CHUNK_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            is_filedesc = line.startswith(b"filedesc:")
            if version is None and not is_filedesc:
                raise ValueError("an ARC file must begin with a filedesc record")
            # The version is unknown until filedesc is read, but both formats end with the length.
            header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(
                line.decode("latin-1")
            )
            fetched_at = header and _parse_timestamp(header["date"])
            if not fetched_at:
                self.unreadable_bytes += len(line)
                continue

            declared_length = int(header["length"])
            content = self._read(declared_length)
            offset += len(content)
            if is_filedesc:
                version = _parse_version(content)
            checksum = header.groupdict().get("checksum", "-")
            yield ArcRecord(
                offset=start,
                url=header["url"],
                ip=header["ip"],
                fetched_at=fetched_at,
                content_type="text/plain" if is_filedesc else header["content_type"],
                checksum=None if checksum == "-" else checksum,
                content=content,
                is_cut_off=len(content) < declared_length,
            )

    def _read(self, length: int) -> bytes:
        """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_CHUNK_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_version(filedesc: bytes) -> int:
    match = re.match(rb"\s*([12])\s", filedesc)
    if not match:
        raise ValueError(f"unknown ARC version in {filedesc[:20]!r}")
    return int(match[1])


def _parse_timestamp(digits: str) -> datetime | None:
    """Parse a UTC YYYYMMDDhhmmss timestamp, or return None if it is invalid.

    Missing trailing digits are zero-padded, and fractional seconds are truncated.
    """
    padded = digits.ljust(14, "0")
    try:
        return datetime(
            int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
