"""Tests for ARC-to-WARC conversion and WARC reading, using a synthetic crawl."""

import base64
import gzip
import io
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from campustally.llm.arc import ArcReader
from campustally.llm.arc_to_warc import convert_arc_to_warc
from campustally.llm.warc import http_header, index_captures, read_warc
from tests.comparing import assert_same_rows, collect_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# The payload contains fake ARC and WARC headers, so records can only be delimited by length.
FAKE_RECORD_HEADERS = (
    b"\r\n\r\nWARC/1.1\r\nhttp://x.example/ 1.1.1.1 19990101000000 text/html 5\n"
)
PAGE = FAKE_RECORD_HEADERS.ljust(1000, b"\xe9")


def make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode() + content + b"\n"


VERSION_1 = [
    make_arc_record(
        "filedesc://a.arc 0.0.0.0 19961104142103 text/plain",
        b"1 0 Test\nURL IP-address\n",
    ),
    make_arc_record(
        "http://a.example/a b 192.0.2.1 19961104142104 text/html; charset=x",
        HTTP_HEADERS + PAGE,
    ),
    make_arc_record(
        "http://a.example/small 192.0.2.1 199611041422 text/html",
        HTTP_HEADERS + PAGE[:999],
    ),
    make_arc_record("dns:a.example 192.0.2.53 19961399000000 text/dns", PAGE),
]
VERSION_2 = [
    make_arc_record(
        "filedesc://b.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 b.arc",
        b"2 0 Test\n",
    ),
    make_arc_record(
        "http://b.example/ - 20010203040507 text/html 302 abc /moved 70 b.arc",
        HTTP_HEADERS + PAGE,
    ),
    make_arc_record(
        "http://b.example/small - 20010203040508 text/html 200 - - 99 b.arc",
        HTTP_HEADERS + PAGE[:999],
    ),
    make_arc_record(
        "http://b.example/empty - 20010203040509 no-type 204 - - 999 b.arc",
        HTTP_HEADERS,
    ),
]


@pytest.fixture
def crawl(tmp_path) -> str:
    (tmp_path / "arc" / "later").mkdir(parents=True)
    (tmp_path / "arc" / "a crawl.arc").write_bytes(b"".join(VERSION_1))
    (tmp_path / "arc/later/a crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, VERSION_2))
    )
    return str(tmp_path / "arc")


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, crawl, tmp_path):
    report_df = convert_arc_to_warc(spark, crawl, f"{tmp_path}/warc")
    assert_same_rows(report_df.drop("file", "warc_file"), [(4, 0, 0), (4, 1, 0)])
    records_df = read_warc(spark, f"{tmp_path}/warc")
    expected = [
        (
            "warcinfo",
            None,
            datetime(1996, 11, 4, 14, 21, 3),
            b"1 0 Test\nURL IP-address\n",
        ),
        ("response", "http://a.example/a%20b", datetime(1996, 11, 4, 14, 21, 4), PAGE),
        (
            "response",
            "http://a.example/small",
            datetime(1996, 11, 4, 14, 22),
            PAGE[:999],
        ),
        ("resource", "dns:a.example", datetime(1996, 11, 4, 14, 22), PAGE),
        ("warcinfo", None, datetime(2001, 2, 3, 4, 5, 6), b"2 0 Test\n"),
        ("revisit", "http://b.example/", datetime(2001, 2, 3, 4, 5, 7), b""),
        (
            "response",
            "http://b.example/small",
            datetime(2001, 2, 3, 4, 5, 8),
            PAGE[:999],
        ),
        ("response", "http://b.example/empty", datetime(2001, 2, 3, 4, 5, 9), b""),
    ]
    assert_same_rows(
        records_df.select("record_type", "url", "date", "payload"), expected
    )

    records_by_url = {row.url: row for row in records_df.collect()}
    original = records_by_url["http://a.example/a%20b"]
    revisit = records_by_url["http://b.example/"]
    assert revisit.refers_to == original.record_id
    assert revisit.headers["warc-refers-to-date"] == "1996-11-04T14:21:04Z"
    assert revisit.headers["arc-location"] == "/moved"
    assert original.headers["warc-ip-address"] == "192.0.2.1"
    for row, block in (original, HTTP_HEADERS + PAGE), (revisit, HTTP_HEADERS):
        for name, content in ("warc-payload-digest", PAGE), (
            "warc-block-digest",
            block,
        ):
            assert base64.b32decode(row.headers[name][5:]) == sha1(content).digest()
    assert records_df.filter(http_header("content-type") == "text/html").count() == 5


def test_precedence_selects_original_and_record_ids_are_stable(spark, crawl, tmp_path):
    convert_arc_to_warc(spark, crawl, f"{tmp_path}/one")
    convert_arc_to_warc(spark, crawl, f"{tmp_path}/two", precedence=F.length("url"))
    default_df, custom_df = (
        read_warc(spark, f"{tmp_path}/{name}") for name in ("one", "two")
    )
    assert_same_rows(
        default_df.select("record_id").distinct(),
        collect_rows(custom_df.select("record_id")),
    )
    revisits_df = index_captures(custom_df, F.col("url")).filter(
        "record_type = 'revisit'"
    )
    digest = sha1(PAGE).hexdigest()
    expected = ("http://a.example/a%20b", 1000, digest, "revisit", "http://b.example/")
    assert_same_rows(revisits_df, [expected])


def test_skips_malformed_line_and_flags_truncated_record():
    # The stream is corrupted on purpose.
    reader = ArcReader(
        io.BytesIO(VERSION_1[0] + b"garbage\n" + VERSION_1[1] + VERSION_1[2][:-50])
    )
    assert [record.is_truncated for record in reader] == [False, False, True]
    assert reader.skipped_bytes == len("garbage\n")


def test_recovers_records_from_truncated_gzip_file(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    gzip_members = b"".join(gzip.compress(record, 0) for record in VERSION_1)
    (tmp_path / "arc" / "cut.arc.gz").write_bytes(gzip_members[:-100])
    convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    truncation_df = read_warc(spark, f"{tmp_path}/warc").select(
        F.col("headers")["warc-truncated"]
    )
    assert_same_rows(truncation_df, [(None,)] * 3 + [("unspecified",)])


def test_corrupt_warc_error_includes_file_name(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="short.warc is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_crawl_writes_no_files_and_existing_output_dir_is_rejected(
    spark, tmp_path
):
    (tmp_path / "arc").mkdir()
    assert convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").isEmpty()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
