"""Tests for ARC and WARC handling. All archives are synthetic; some are deliberately corrupted."""

import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.archives import convert_to_warc, list_archives, read_warc
from tallyspark.llm.kernels import warc_format
from tallyspark.llm.kernels.arc_format import ArcReader
from tests.compare import collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.1.1.1 20010101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff"
)


def arc(version, *records):
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 Crawler\nfields\n" % version,
    )
    v2_fields = " 200 c0ffee - 0 old.arc" if version == 2 else ""
    return b"".join(
        f"{url} 192.0.2.7 {date} text/html; charset=x{v2_fields} {len(body)}\n".encode()
        + body
        + b"\n"
        for url, date, body in (file_header, *records)
    )


def read(data):
    reader = ArcReader(io.BytesIO(data))
    return [
        record for record in reader if not record.describes_file
    ], reader.unreadable_bytes


def test_parses_record_headers_by_arc_version():
    record = (
        "http://a.example/with space",
        "199611041421",
        HTTP_HEADER + RECORD_LIKE_PAYLOAD,
    )
    (first, second), unreadable_bytes = read(arc(1, record) + arc(2, record))
    timestamp = datetime(1996, 11, 4, 14, 21)
    assert (
        first[1:5]
        == second[1:5]
        == (record[0], "192.0.2.7", timestamp, "text/html; charset=x")
    )
    assert (first.checksum, second.checksum, unreadable_bytes) == (None, "c0ffee", 0)
    assert first.content == second.content == record[2]


def test_reader_recovers_from_wrong_length_and_flags_truncated_record():
    data = arc(
        1,
        *[(f"http://a.example/{n}", "20010203040506", b"0123456789") for n in range(3)],
    )
    records, unreadable_bytes = read(data.replace(b" 10\n", b" 4\n", 1)[:-4])
    contents = [(record.content, record.is_cut_off) for record in records]
    assert contents == [(b"0123", False), (b"0123456789", False), (b"0123456", True)]
    assert unreadable_bytes == len(b"456789\n")
    for invalid_data in (b"<html>\n", arc(3)):
        with pytest.raises(ValueError):
            read(invalid_data)


def test_warc_record_has_required_fields():
    (record,), _ = read(
        arc(1, ("http://a.example/é x", "20010203040506", HTTP_HEADER + b"abc"))
    )
    data = warc_format.from_arc(record, "old.arc").to_bytes()
    assert data.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert data.endswith(b"Content-Length: 47\r\n\r\n" + HTTP_HEADER + b"abc\r\n\r\n")
    (parsed,) = warc_format.read_records(io.BytesIO(data))
    assert parsed.fields["WARC-Date"] == "2001-02-03T04:05:06Z"
    assert parsed.fields["WARC-Target-URI"] == "http://a.example/%C3%A9%20x"
    assert (
        parsed.fields["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    with pytest.raises(ValueError, match="damaged"):
        list(warc_format.read_records(io.BytesIO(data.replace(b"abc\r", b"abd\r"))))


@pytest.fixture
def crawl(spark, tmp_path):
    duplicate_body = HTTP_HEADER + RECORD_LIKE_PAYLOAD
    files = {
        "crawl/one year/x.arc": arc(
            1,
            ("http://a/", "20020101000000", duplicate_body),
            ("http://empty/", "20020101000000", HTTP_HEADER),
            ("ftp://file/", "20020101000000", RECORD_LIKE_PAYLOAD),
        ),
        "crawl/two/x.arc.gz": gzip.compress(
            arc(
                2,
                ("http://b/", "20010101000000", duplicate_body),
                *[("http://c/", "20030101000000", duplicate_body)] * 2,
                ("http://void/", "20030101000000", HTTP_HEADER),
                ("http://long/", "20030101000000", HTTP_HEADER + bytes(20_000_000)),
            )
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    return list_archives(spark, str(tmp_path / "crawl"))


def test_duplicate_payloads_become_revisits_of_earliest_capture(crawl, tmp_path):
    paths = (
        crawl.union(crawl)
        .union(crawl.select(F.lit(None)))
        .withColumn("originals", F.lit(1))
    )
    manifest = convert_to_warc(paths, str(tmp_path / "warc"))
    assert collect_rows(manifest.drop("path", "arc_path")) == [(4, 1, 0), (6, 3, 0)]
    records = read_warc(manifest).collect()
    url_by_id = {record.record_id: record.url for record in records}
    assert len(url_by_id) == 10
    assert {
        (r.url, r.record_type, url_by_id.get(r.refers_to), r.payload) for r in records
    } == {
        (None, "warcinfo", None, b"1 0 Crawler\nfields\n"),
        (None, "warcinfo", None, b"2 0 Crawler\nfields\n"),
        ("http://a/", "revisit", "http://b/", b""),
        ("http://b/", "response", None, RECORD_LIKE_PAYLOAD),
        ("http://c/", "revisit", "http://b/", b""),
        ("http://empty/", "response", None, b""),
        ("http://void/", "revisit", "http://empty/", b""),
        ("ftp://file/", "resource", None, RECORD_LIKE_PAYLOAD),
        ("http://long/", "response", None, bytes(20_000_000)),
    }


def test_conversion_is_deterministic_with_tied_ranks(crawl, tmp_path):
    def convert(name):
        manifest = convert_to_warc(
            crawl, str(tmp_path / name), F.lit(0), min_revisit_bytes=1
        )
        assert sum(row.n_revisits for row in manifest.collect()) == 3
        return [Path(path).read_bytes() for (path,) in collect_rows(manifest, "path")]

    assert convert("first") == convert("second")


def test_empty_input_returns_no_records(crawl, tmp_path):
    assert read_warc(convert_to_warc(crawl.limit(0), str(tmp_path / "warc"))).isEmpty()
