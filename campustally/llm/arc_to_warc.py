"""Convert a legacy crawl from ARC to WARC, deduplicating large payloads.

The files are read twice to avoid shuffling payloads. The first pass computes digests, which Spark
uses to find duplicates. The second writes each WARC file using that file's list of revisits.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm import warc
from campustally.llm.arc import ArcReader, ArcRecord
from campustally.llm.files import create_folder, publishing
from campustally.llm.tasks import Columns, map_partitions, store
from campustally.sources.sizes import shuffle_partitions

# The WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters that need no percent-encoding in a URI, besides letters, digits and "_.-~".
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_RESPONSE_SCHEMA = (
    "file string, offset long, record_id string, url string, date string, "
    "http_headers string, digest binary"
)
_REPORT_SCHEMA = (
    "file string, warc_file string, n_records long, n_revisits long, skipped_bytes long"
)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file to a gzipped WARC file in the new folder ``warc_path``.

    A file description becomes a ``warcinfo`` record, an HTTP response a ``response`` and anything
    else a ``resource``. Record ids are derived from the file URI and record offset, so they are
    stable across runs. Among responses with identical payloads of at least ``min_revisit_bytes``,
    the one with the lowest ``precedence`` is kept and the rest become ``revisit`` records.
    ``precedence`` is an expression over ``url``, ``date`` and ``http_headers``, and defaults to the
    date. Nulls sort last, and ties are broken by file and offset.

    Returns one row per file with ``warc_file``, ``n_records``, ``n_revisits`` and ``skipped_bytes``
    (bytes outside any record). A truncated file is converted up to EOF, and its last record is
    flagged as truncated. Empty payloads are written normally; an empty folder produces no files.
    """
    files_df = warc.list_archive_files(spark, arc_path)
    folder = create_folder(spark, warc_path)
    precedence = F.col("date") if precedence is None else precedence
    responses_df = map_partitions(
        files_df, partial(_list_responses, min_revisit_bytes), _RESPONSE_SCHEMA
    )
    reference = F.struct("record_id", "url", "date").alias("reference")
    sort_keys = (
        precedence.isNull().alias("unranked"),
        precedence.alias("rank"),
        "file",
        "offset",
    )
    with store(
        responses_df.select("digest", F.struct(*sort_keys, reference).alias("own")),
        "digests",
    ) as digests:
        first_record = F.min("own").alias("first")
        groups_df = digests.rows.groupBy("digest").agg(
            first_record, F.count("*").alias("n")
        )
        with store(groups_df.filter("n > 1"), "originals") as originals:
            duplicates_df = digests.rows.join(originals.for_join(), "digest").filter(
                "NOT own <=> first"
            )
            revisit = F.struct("own.offset", "first.reference")
            revisits_df = duplicates_df.groupBy("own.file").agg(
                F.collect_list(revisit).alias("revisits")
            )
            joined_df = files_df.join(revisits_df.hint("merge"), "file", "left")
            repartitioned_df = joined_df.repartition(shuffle_partitions(spark))
            return store(
                map_partitions(
                    repartitioned_df, partial(_convert_files, folder), _REPORT_SCHEMA
                ),
                "report",
            ).rows


def _list_responses(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_responses(file: str) -> Iterator[tuple[int, tuple]]:
        with _open_arc(file) as reader:
            for record in reader:
                http_headers, payload = warc.split_http(record.content)
                if (
                    http_headers
                    and len(payload) >= min_bytes
                    and not record.is_truncated
                ):
                    reference = (
                        _make_record_id(file, record.offset),
                        _format_uri(record),
                        _format_date(record),
                    )
                    details = http_headers.decode("latin-1"), sha256(payload).digest()
                    yield len(http_headers) + len(record.url), (
                        file,
                        record.offset,
                        *reference,
                        *details,
                    )

    files = (file for batch in batches for file in batch["file"].to_pylist())
    return warc.batch_rows(
        response for file in files for response in iter_responses(file)
    )


def _convert_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for file, revisit_list in zip(batch["file"].to_pylist(), batch["revisits"]):
            revisits = {
                entry["offset"]: entry["reference"]
                for entry in revisit_list.as_py() or []
            }
            stem = file.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
            warc_file = (
                f"{folder}/{stem}-{sha256(file.encode()).hexdigest()[:16]}.warc.gz"
            )
            n_records, warcinfo_id = 0, None
            with _open_arc(file) as reader, publishing(warc_file) as output:
                for n_records, record in enumerate(reader, 1):
                    output.write(
                        _to_warc_record(
                            file, record, revisits.get(record.offset), warcinfo_id
                        )
                    )
                    if record.describes_file:
                        warcinfo_id = _make_record_id(file, record.offset)
            yield [
                [value]
                for value in (
                    file,
                    warc_file,
                    n_records,
                    len(revisits),
                    reader.skipped_bytes,
                )
            ]


def _to_warc_record(
    file: str, record: ArcRecord, original: dict | None, warcinfo_id: str | None
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file, record.offset),
        "WARC-Date": _format_date(record),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": " ".join(record.content_type.split()) or None,
    }
    if record.describes_file:
        return warc.build_gzipped_record(fields, record.content)
    http_headers, payload = warc.split_http(record.content)
    fields |= {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Target-URI": _format_uri(record),
        "WARC-IP-Address": (
            None if record.ip_address in ("-", "0.0.0.0") else record.ip_address
        ),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": warc.labelled_digest(payload),
        **{f"ARC-{name.title()}": value for name, value in record.details.items()},
    }
    if http_headers:
        fields["Content-Type"] = "application/http;msgtype=response"
    if original:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return warc.build_gzipped_record(
        fields, http_headers if original else record.content
    )


def _make_record_id(file: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}').urn}>"


def _format_uri(record: ArcRecord) -> str:
    return quote(record.url, _URI_SAFE_CHARACTERS)


def _format_date(record: ArcRecord) -> str:
    return record.date.isoformat().replace("+00:00", "Z")


@contextmanager
def _open_arc(file: str) -> Iterator[ArcReader]:
    with warc.open_archive(file) as stream:
        yield ArcReader(io.BufferedReader(_TruncationTolerantReader(stream), 1 << 16))


class _TruncationTolerantReader(io.RawIOBase):
    """Stream wrapper that treats truncation of a compressed file as a normal EOF."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._stream.readinto1(buffer)
        except EOFError:
            return 0
