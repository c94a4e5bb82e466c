"""Reader for ARC files (versions 1 and 2), the web archive format that preceded WARC.

Each record consists of a header line, content of the declared length, and a newline. The first
record, whose URL starts with ``filedesc://``, gives the version, which determines the header fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

# Crawlers wrote spaces into URLs and content types, so match fields by pattern instead of splitting.
_SHARED_FIELDS = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>.*)"
_VERSION_2_FIELDS = (
    rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_SHARED_FIELDS + _LENGTH_FIELD),
    b"2": re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_FILE_DESCRIPTION = "filedesc://"
_MAX_LINE_BYTES = 1 << 20
_BYTES_PER_READ = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes; ``details`` holds the extra v2 fields."""

    offset: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    details: dict[str, str]
    content: bytes
    is_truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILE_DESCRIPTION)


class ArcReader:
    """Iterates over the records of an uncompressed ARC stream.

    Malformed header lines are skipped and counted in ``skipped_bytes``. A record cut off by EOF is
    flagged as truncated. An invalid date falls back to the previous record's date. A stream without
    a file description record is parsed as version 1.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        pattern = _HEADER_PATTERNS[b"1"]
        prev_date = datetime.fromtimestamp(0, UTC)
        offset = 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            is_filedesc = line.startswith(_FILE_DESCRIPTION.encode())
            match = (_HEADER_PATTERNS[b"1"] if is_filedesc else pattern).fullmatch(line)
            if not match:
                self.skipped_bytes += 0 if line.isspace() else len(line)
                offset += len(line)
                continue
            content = self._read(int(match["length"]))
            if is_filedesc:
                pattern = _HEADER_PATTERNS.get(content[:1], pattern)
                match = pattern.fullmatch(line) or match
            record = _parse_record(match, offset, content, prev_date)
            yield record
            prev_date = record.date
            offset += len(line) + len(content)

    def _read(self, length: int) -> bytes:
        """Read in chunks so that a corrupt length cannot allocate more memory than the file size."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _BYTES_PER_READ))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_record(
    header: re.Match, offset: int, content: bytes, prev_date: datetime
) -> ArcRecord:
    fields = {
        name: text.decode(errors="replace") for name, text in header.groupdict().items()
    }
    url, ip, timestamp, content_type, length = map(
        fields.pop, ("url", "ip", "date", "type", "length")
    )
    details = {name: value for name, value in fields.items() if value != "-"}
    date = _parse_timestamp(timestamp) or prev_date
    is_truncated = len(content) < int(length)
    return ArcRecord(
        offset, url, ip, date, content_type, details, content, is_truncated
    )


def _parse_timestamp(timestamp: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]:0<6}Z")
    except ValueError:
        return None
