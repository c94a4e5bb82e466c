"""WARC 1.1 (ISO 28500) support: serialize records and read archive folders into a DataFrame."""

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm.files import open_file
from campustally.llm.tasks import Columns, map_partitions, store
from campustally.sources.sizes import shuffle_partitions

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per record.

    ``headers`` maps every lowercased WARC field name to its value, and common fields also get their
    own columns. The content block is split into ``http_headers`` (empty unless it is an HTTP
    response) and ``payload``. A corrupt archive fails the job with an error naming the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        files = (file for batch in batches for file in batch["file"].to_pylist())
        return batch_rows(record for file in files for record in _read_records(file))

    schema = (
        "file string, headers map<string, string>, http_headers string, payload binary"
    )
    get_header = F.col("headers").getItem
    return map_partitions(
        list_archive_files(spark, path), read_partition, schema
    ).select(
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-date").try_cast("timestamp_ltz").alias("date"),
        get_header("warc-refers-to").alias("refers_to"),
        "*",
    )


def index_captures(records_df: DataFrame, key: Column | None = None) -> DataFrame:
    """Return the full payload's size and SHA-1 for each response and revisit from ``read_warc``.

    Captures are identified by ``key``, which defaults to the record id. A revisit inherits
    ``payload_bytes`` and ``payload_digest`` from the response it ``refers_to``; both are null if
    that response is missing.
    """
    key = F.col("record_id") if key is None else key
    metadata_df = records_df.filter("record_type IN ('response', 'revisit')").select(
        key.alias("key"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("holder"),
    )
    captures_df = store(metadata_df, "captures").rows
    responses_df = captures_df.filter("record_type = 'response'")
    lookup_df = responses_df.drop("record_type").withColumnRenamed("key", "refers_to")
    revisits_df = captures_df.filter("record_type = 'revisit'").select(
        "key", "record_type", "holder"
    )
    resolved_df = revisits_df.join(lookup_df.hint("merge"), "holder", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "holder"
    )


def http_header(name: str) -> Column:
    """Extract the first value of header ``name`` from ``http_headers``; null if absent or empty."""
    value = F.regexp_extract("http_headers", rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` URI under ``path``, repartitioned across tasks. No content is read."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(F.col("path").alias("file")).repartition(
        shuffle_partitions(spark)
    )


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Open an archive as an uncompressed byte stream, handling single- and multi-member gzip."""
    with open_file(address) as file:
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        buffered = io.BufferedReader(file, 1 << 20)
        yield gzip.GzipFile(fileobj=buffered) if is_gzip else buffered


def batch_rows(sized_rows: Iterable[tuple[int, tuple]]) -> Iterator[Columns]:
    """Group ``(size, row)`` pairs into columnar batches of a few megabytes."""
    rows, batch_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        batch_bytes += size
        if batch_bytes >= _BYTES_PER_BATCH:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the trailing blank line) and body.

    Any other block is returned as the body, with empty headers.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        blank_line.end() if (blank_line := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def labelled_digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def build_gzipped_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member with its length and block digest, omitting null fields."""
    digest = labelled_digest(block)
    length = str(len(block))
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": length}
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode()
    return gzip.compress(header + block + b"\r\n\r\n", _GZIP_LEVEL, mtime=0)


def _read_records(address: str) -> Iterator[tuple[int, tuple]]:
    try:
        with open_archive(address) as stream:
            for line in stream:
                if line.isspace():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"a record starts with {line[:40]!r}")
                headers = _read_headers(stream)
                block = stream.read(length := int(headers["content-length"]))
                if len(block) < length:
                    raise EOFError("the last record is cut short")
                http_headers, payload = split_http(block)
                size = length + sum(map(len, headers.values()))
                yield size, (address, headers, http_headers.decode("latin-1"), payload)
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile) as exc:
        raise ValueError(f"{address} is damaged: {exc!r}") from exc


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers
