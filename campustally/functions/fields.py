"""Split delimited lines into positional fields and parse them with strict type conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from campustally.functions.times import as_utc_time

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_fields(line: Column, separator: str, num_fields: int) -> Column:
    """Split off the first ``num_fields`` fields of ``line`` as an array, or null if it has none.

    Quotes are not interpreted and fields are not trimmed. Trailing empty fields are dropped; other
    empty fields are kept. Any remainder of the line is left unsplit in one extra element.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    # rtrim scans the whole line, so only apply it to the few lines that need it.
    trimmed = F.when(
        line.endswith(separator), F.rtrim(line, F.lit(separator))
    ).otherwise(line)
    pattern = separator if separator.isalnum() else "\\" + separator
    return F.split(empty_as_null(trimmed), pattern, num_fields + 1)


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def as_integer(text: Column, data_type: IntegralType = LongType()) -> Column:
    """Parse optionally signed ASCII digits as an integer; return null if invalid or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(
    text: Column, data_type: DoubleType | FloatType = DoubleType()
) -> Column:
    """Parse a finite, optionally space-padded decimal as a float; return null otherwise."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    return finite_or_null(value)


def finite_or_null(value: Column) -> Column:
    for non_finite in ("nan", "inf", "-inf"):
        value = F.nullif(value, F.lit(float(non_finite)))
    return value


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null if invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return as_integer(text, data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return parse_number(text, data_type)
    if isinstance(data_type, TimestampType):
        return as_utc_time(text)
    return text.try_cast(data_type)
