"""Helpers for building small input tables and text files."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from campustally.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def parse_utc(time: str) -> datetime:
    return datetime.fromisoformat(time).replace(tzinfo=UTC)


NOON = parse_utc("2025-03-10 12:00")


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named table to simulate newly arrived data."""
    for table_name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        add_file(data_dir, table_name, pa.Table.from_pylist(records, schema))
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir())):04d}.parquet")


def write_text_files(folder: Path, *files: Iterable[str]) -> str:
    folder.mkdir(parents=True)
    for index, lines in enumerate(files):
        (folder / f"{index}.txt").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def url(page: str) -> str:
    """Build the URL for a page given as ``subject/teacher``."""
    return "http://" + page.replace("/", ".school.example/", 1)


def log_line(
    time: str = "2025-03-10 12:00:00",
    ip: str = "10.0.0.1",
    page: str = "java/ada",
    millis: object = 20,
    visitor: str = "v1",
    came_from: str | None = None,
    agent: str = "browser",
) -> str:
    referrer = url(came_from) if came_from else ""
    return f"{time}|{ip}|{url(page)}|200|512|{millis}|{visitor}|{referrer}|{agent}"


def access_rows(lines: Iterable[str | None], first_id: int = 1) -> list[tuple]:
    return [
        (line_id, "edge", NOON, line) for line_id, line in enumerate(lines, first_id)
    ]


def rule_line(
    start: int | str, end: int | str, province: str, city: str = "town"
) -> str:
    return f"-|-|{start}|{end}|-|-|{province}|{city}|net"


def number_lines(lines: Iterable[str | None], *extra_fields: object) -> list[tuple]:
    return [(line_id, *extra_fields, line) for line_id, line in enumerate(lines, 1)]
