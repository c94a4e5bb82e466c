"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; return null if invalid."""
    return F.when(
        text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    )


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``timestamp``."""
    epoch_us = F.unix_micros(timestamp)
    period_us = F.lit(to_micros(duration))
    return F.call_function("div", epoch_us - F.pmod(epoch_us, period_us), period_us)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period of ``duration``, such as the hour."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
