"""Read and write WARC 1.1 records (ISO 28500), and convert ARC records to WARC."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tallyspark.llm.kernels.arc_format import ArcRecord

HTTP_RESPONSE = "application/http; msgtype=response"

# Standard profile URI for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block (optional HTTP headers, then the payload)."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes

    def as_revisit_of(self, original: Mapping[str, str]) -> WarcRecord:
        """Return this capture as a revisit record with no payload.

        `original` gives the `record_id`, `url` and `date` of the record it refers to.
        """
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        return WarcRecord(self.fields | revisit_fields, self.http_headers, b"")

    def to_bytes(self) -> bytes:
        block = self.http_headers + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def from_arc(record: ArcRecord, arc_path: str) -> WarcRecord:
    """Convert an ARC record to WARC, deriving a deterministic id from its file path and offset.

    The ARC file header becomes a `warcinfo` record, HTTP and DNS responses become `response`
    records, and everything else becomes a `resource` record.
    """
    is_http = record.content.startswith(b"HTTP/")
    is_response = is_http or record.url.startswith("dns:")
    warc_type = (
        "warcinfo"
        if record.describes_file
        else "response" if is_response else "resource"
    )
    http_headers, payload = _split_block(record.content, is_http)
    media_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc_path}#{record.offset}').urn}>",
        "WARC-Date": f"{record.fetched_at.isoformat()}Z",
        "Content-Type": HTTP_RESPONSE if is_http else media_type,
    }
    if not record.describes_file:
        fields["WARC-Target-URI"] = quote(
            record.url, safe=_URI_SAFE_CHARS, encoding="latin-1"
        )
        fields["WARC-Payload-Digest"] = digest(payload)
        if record.ip not in _UNKNOWN_ADDRESSES:
            fields["WARC-IP-Address"] = record.ip
    if record.checksum:
        fields["ARC-Checksum"] = record.checksum
    if record.is_cut_off:
        fields["WARC-Truncated"] = "unspecified"
    return WarcRecord(fields, http_headers, payload)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a stream, raising on truncation or a SHA-1 block digest mismatch."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name] = value.strip()
        block = stream.read(length := int(fields["Content-Length"]))
        expected_digest = fields.get("WARC-Block-Digest", "")
        if len(block) < length or (
            expected_digest.startswith("sha1:") and expected_digest != digest(block)
        ):
            raise ValueError(
                f"the WARC record {fields.get('WARC-Record-ID')} is damaged"
            )
        is_http = fields.get("Content-Type", "").startswith("application/http")
        yield WarcRecord(fields, *_split_block(block, is_http))


def _split_block(block: bytes, is_http: bool) -> tuple[bytes, bytes]:
    if not is_http:
        return b"", block
    blank_line = _END_OF_HTTP_HEADERS.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]
