"""Parsing for the web access log, which has one pipe-separated request per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.functions.addresses import with_ip_number
from campustally.functions.columns import with_pushdown_barrier
from campustally.functions.fields import as_integer, empty_as_null, split_fields
from campustally.functions.times import as_utc_time
from campustally.functions.urls import subject_of, teacher_of
from campustally.records.bad_lines import SKIP
from campustally.records.delimited import with_problem


def _identity(text: Column) -> Column:
    return text


# Each column's zero-based field index and parser.
_ADDRESS_FIELD = 1
COLUMNS = {
    "request_time": (0, as_utc_time),
    "ip": (_ADDRESS_FIELD, _identity),
    "ip_num": (_ADDRESS_FIELD, _identity),
    "subject": (2, subject_of),
    "teacher": (2, teacher_of),
    "status": (3, as_integer),
    "bytes_sent": (4, as_integer),
    "millis": (5, as_integer),
    "visitor": (6, empty_as_null),
    "from_subject": (7, subject_of),
    "from_teacher": (7, teacher_of),
    "user_agent": (8, empty_as_null),
}

_REJECT_REASONS = {
    "ip_num": "no address",
    "request_time": "no request time",
    "subject": "no page URL",
}


def parse_requests(
    lines: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Add the requested ``COLUMNS`` and ``problem``, which is set if a ``required`` one is null.

    Parsing dominates the cost of a log job, so only the requested columns are parsed.
    """
    column_specs = {name: COLUMNS[name] for name in (*required, *optional)}
    fields = split_fields(
        F.col("line"), "|", max(index for index, _ in column_specs.values()) + 1
    )
    column_exprs = {
        name: parse(F.get("_fields", index))
        for name, (index, parse) in column_specs.items()
    }
    parsed = (
        lines.withColumn("_fields", fields).withColumns(column_exprs).drop("_fields")
    )
    parsed = with_pushdown_barrier(parsed, list(column_specs))
    if "ip_num" in column_specs:
        # The column still holds the address as a string; converting it requires separate steps.
        parsed = with_ip_number(parsed, address="ip_num")
    checks = [(name, _REJECT_REASONS.get(name, f"no {name}")) for name in required]
    return with_problem(parsed, checks)


def parse_valid_requests(
    lines: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Return requests whose ``required`` columns are non-null. Those with ``ip_num`` are *hits*."""
    return SKIP.screen(parse_requests(lines, *required, optional=optional))
