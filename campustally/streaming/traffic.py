"""Event-time streams over the access log. Resent lines are deduplicated; late data is never dropped.

State is partitioned by time, and each micro-batch reads only the hours or days it can affect.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campustally.functions.times import period_number, period_start, utc_date
from campustally.operators.ranking import count_by
from campustally.operators.sessions import events_to_spans, merge_spans
from campustally.plans.ip_rules import build_ip_lookup, read_rules
from campustally.plans.visitors import SESSION_GAP
from campustally.records.access_log import parse_valid_requests
from campustally.sources.scratch import Materialized, new_scratch_folder
from campustally.sources.stored import StoredTable, keep_latest_by, net_counts
from campustally.streaming.ledger import build_dedup_writer
from campustally.streaming.runner import AVAILABLE_NOW, Pace, run_streams, stream_table

_HOUR = timedelta(hours=1)
# Sessions are partitioned by start period, using the shortest of these lengths that covers the
# session duration plus the gap. The last length exceeds the full range of timestamp years.
_PERIOD_HOURS = [16**level for level in range(8)]


def _stream_timed_requests(
    spark: SparkSession, data_dir: str, folder: str, pace: Pace, client_col: str
) -> tuple[DataFrame, StoredTable]:
    """Return the stream of requests with a timestamp and ``client_col``, and its dedup ledger."""
    valid_df = parse_valid_requests(
        stream_table(spark, data_dir, "access_log", pace), client_col, "request_time"
    )
    request_date = utc_date(F.col("request_time")).alias("request_date")
    requests_df = valid_df.select("line_id", client_col, "request_time", request_date)
    return requests_df, StoredTable(
        spark, f"{folder}/ledger", requests_df.schema, "request_date"
    )


def _collect_request_hours(requests_df: DataFrame) -> list[int]:
    return requests_df.agg(
        F.collect_set(period_number(F.col("request_time"), _HOUR))
    ).first()[0]


def _filter_by_batch_keys(
    batch: Materialized, stored_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of ``stored_df`` whose ``join_key`` is in the batch, for any batch size."""
    return stored_df.join(
        batch.for_join(batch.rows.select(join_key).distinct()), join_key, "semi"
    )


def hourly_hits_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "hour_start timestamp_ltz, province string, n bigint, request_date date"
    return StoredTable(spark, f"{folder}/hourly_hits", schema, "request_date")


def stream_province_hourly_hits(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hit counts per clock hour and province. IP rules are read once, at startup."""
    folder = folder or new_scratch_folder(spark, "hourly-stream").path
    table = hourly_hits_table(spark, folder)
    hits_df, ledger = _stream_timed_requests(spark, data_dir, folder, pace, "ip_num")
    province_lookup = build_ip_lookup(read_rules(spark, data_dir))
    hour = period_start(F.col("request_time"), timedelta(hours=1)).alias("hour_start")

    def upsert_hit_counts(
        batch_id: int, batch: Materialized, dates: list[date]
    ) -> None:
        if not table.holds(batch_id):
            counts_df = count_by(
                province_lookup.label(batch.rows, "ip_num"),
                "request_date",
                hour,
                "province",
            )
            table.replace(
                batch_id, net_counts(counts_df.unionByName(table.read(dates))), dates
            )

    run_streams(
        spark,
        folder,
        pace,
        hourly_hits=build_dedup_writer(hits_df, ledger, upsert_hit_counts),
    )
    return table.read().drop("request_date")


def burst_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "ip_num bigint, window_start timestamp_ltz, n bigint, started_on date"
    keep_latest = keep_latest_by("ip_num", "window_start", "started_on")
    return StoredTable(spark, f"{folder}/bursts", schema, "started_on", keep_latest)


def minute_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of hits per IP and epoch minute, partitioned by epoch hour."""
    schema = "ip_num bigint, minute bigint, n bigint, hour bigint"
    return StoredTable(spark, f"{folder}/minutes", schema, "hour", net_counts)


def find_bursts(
    new_df: DataFrame, history_df: DataFrame, minutes: int, threshold: int
) -> DataFrame:
    """Find sliding windows with at least ``threshold`` hits from one IP, given per-minute counts.

    Only windows that include hits from ``new_df`` are returned.
    """
    counts_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        history_df, allowMissingColumns=True
    )
    minute_counts_df = counts_df.groupBy("ip_num", "minute").agg(
        F.sum("n").alias("n"), F.bool_or("is_new").alias("is_new")
    )
    # A burst needs a minute with at least threshold / minutes hits, which filters out most IPs.
    # The window function sees one row per minute, regardless of an IP's request volume.
    peak = F.max("n").over(Window.partitionBy("ip_num"))
    candidates_df = minute_counts_df.withColumn("peak", peak).filter(
        F.col("peak") * minutes >= threshold
    )
    window_starts = F.explode(F.sequence(F.col("minute") - (minutes - 1), "minute"))
    windows = candidates_df.withColumn("start", window_starts).groupBy(
        "ip_num", "start"
    )
    window_counts_df = windows.agg(
        F.sum("n").alias("n"), F.bool_or("is_new").alias("is_new")
    )
    bursts_df = window_counts_df.filter(F.col("is_new") & (F.col("n") >= threshold))
    return bursts_df.selectExpr(
        "ip_num", "timestamp_seconds(start * 60) AS window_start", "n"
    )


def stream_address_bursts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    minutes: int = 5,
    threshold: int = 50,
) -> DataFrame:
    """Maintain the sliding windows in which one IP made at least ``threshold`` hits.

    Windows are ``minutes`` long and slide by one minute, so a burst appears in several of them.
    """
    if not 1 <= minutes <= 24 * 60:
        raise ValueError(
            f"a window must last from a minute to a day, not {minutes} minutes"
        )
    folder = folder or new_scratch_folder(spark, "burst-stream").path
    table = burst_table(spark, folder)
    history_table = minute_table(spark, folder)
    hits_df, ledger = _stream_timed_requests(spark, data_dir, folder, pace, "ip_num")
    minute = period_number(F.col("request_time"), timedelta(minutes=1)).alias("minute")
    hour = period_number(F.col("request_time"), _HOUR).alias("hour")
    window_hours = math.ceil(minutes / 60)

    def upsert_bursts(batch_id: int, batch: Materialized, dates: list[date]) -> None:
        counts_df = count_by(batch.rows, "ip_num", minute, hour)
        if not table.holds(batch_id):
            nearby_hours = {
                h + offset
                for h in _collect_request_hours(batch.rows)
                for offset in range(-window_hours, window_hours + 1)
            }
            history_df = _filter_by_batch_keys(
                batch, history_table.read(nearby_hours), "ip_num"
            )
            bursts_df = find_bursts(counts_df, history_df, minutes, threshold)
            table.append(
                batch_id,
                bursts_df.withColumn("started_on", utc_date(F.col("window_start"))),
            )
        if not history_table.holds(batch_id):
            history_table.append(batch_id, counts_df)

    run_streams(
        spark, folder, pace, bursts=build_dedup_writer(hits_df, ledger, upsert_bursts)
    )
    return table.read().drop("started_on")


def session_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the session table, partitioned by start hour or a longer ``period`` for long sessions."""
    time_fields = "started_at timestamp_ltz, ended_at timestamp_ltz"
    schema = f"visitor string, {time_fields}, n bigint, period bigint"
    return StoredTable(spark, f"{folder}/sessions", schema, "period", net_counts)


def _period_key[Number: (int, Column)](period_index: Number, level: int) -> Number:
    return period_index * len(_PERIOD_HOURS) + level


def _session_period() -> Column:
    seconds_with_gap = (
        F.unix_seconds("ended_at")
        - F.unix_seconds("started_at")
        + SESSION_GAP.total_seconds()
    )
    candidate_keys = []
    for level, hours in enumerate(_PERIOD_HOURS):
        key = _period_key(period_number(F.col("started_at"), hours * _HOUR), level)
        candidate_keys.append(
            F.when(seconds_with_gap <= hours * _HOUR.total_seconds(), key)
        )
    return F.coalesce(*candidate_keys)


def _candidate_session_periods(hours: list[int]) -> set[int]:
    """Return the partition keys of sessions that a request in one of ``hours`` could merge into."""
    return {
        _period_key(hour // period_hours + offset, level)
        for hour in hours
        for level, period_hours in enumerate(_PERIOD_HOURS)
        for offset in (-1, 0, 1)
    }


def stream_visitor_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each visitor's sessions. A late request may extend a session or merge two.

    Each micro-batch writes only the sessions it changed and retracts the ones they supersede.
    """
    folder = folder or new_scratch_folder(spark, "session-stream").path
    table = session_table(spark, folder)
    visits_df, ledger = _stream_timed_requests(spark, data_dir, folder, pace, "visitor")

    def update_sessions(batch_id: int, batch: Materialized, dates: list[date]) -> None:
        if not table.holds(batch_id):
            existing_df = _filter_by_batch_keys(
                batch,
                table.read(
                    _candidate_session_periods(_collect_request_hours(batch.rows))
                ),
                "visitor",
            )
            new_spans_df = events_to_spans(batch.rows, "request_time")
            spans_df = new_spans_df.unionByName(existing_df, allowMissingColumns=True)
            merged_df = merge_spans(spans_df, "visitor", SESSION_GAP)
            merged_df = merged_df.withColumn("period", _session_period())
            retractions_df = existing_df.withColumn("n", -F.col("n"))
            table.append(batch_id, net_counts(merged_df.unionByName(retractions_df)))

    run_streams(
        spark,
        folder,
        pace,
        sessions=build_dedup_writer(visits_df, ledger, update_sessions),
    )
    return table.read().drop("period")
