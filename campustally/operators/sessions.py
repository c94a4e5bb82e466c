"""Sessionization of timestamped events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campustally.functions.times import to_micros, period_number


def events_to_spans(events: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert each event to a single-event span with ``started_at``, ``ended_at`` and ``n``."""
    span_cols = {
        "started_at": F.col(timestamp_col),
        "ended_at": F.col(timestamp_col),
        "n": F.lit(1).cast("long"),
    }
    return events.withColumns(span_cols)


def merge_spans(
    spans: DataFrame, key_col: str, gap: timedelta, least: str | None = None
) -> DataFrame:
    """Merge spans that share a ``key_col`` value and are at most ``gap`` apart into sessions.

    Spans may be single events or previously computed sessions. If ``least`` names a column, each
    session keeps its minimum value, which can be used to retain details of the first event.

    Spans starting in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated. The window then sees one row per bucket, however many events a key has.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"),
        *([F.min(least).alias(least)] if least else []),
    ]
    buckets = spans.groupBy(
        key_col, period_number(F.col("started_at"), gap).alias("slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(key_col).orderBy("slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    sessionized = buckets.withColumn("breaks", idle_micros > to_micros(gap)).withColumn(
        "session",
        F.count_if("breaks").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return sessionized.groupBy(key_col, "session").agg(*agg_exprs).drop("session")
