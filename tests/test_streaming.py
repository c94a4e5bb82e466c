"""Streaming results must not depend on arrival order, micro-batch boundaries or interruptions."""

import os
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from campustally.plans import countries_sql, measurements_sql, visits_sql, words_sql
from campustally.sources.stored import StoredTable
from campustally.sources.tables import table_path
from campustally.streaming import (
    appends,
    appends_sql,
    running_totals,
    traffic,
    traffic_sql,
)
from campustally.streaming.runner import Pace
from tests.building import (
    NOON,
    access_rows,
    add_file,
    log_line,
    number_lines,
    url,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = {
    running_totals.stream_word_count: ("text_lines", words_sql.WORD_COUNTS),
    running_totals.stream_top_teachers: ("visit_log", visits_sql.TOP_TEACHERS),
    running_totals.stream_geometric_mean: (
        "number_lines",
        measurements_sql.MEANS_BY_FILE,
    ),
    appends.stream_visits_once: ("visit_log", appends_sql.DISTINCT_VISITS),
    appends.stream_country_labels: ("country_lines", countries_sql.LABELLED_RECORDS),
    traffic.stream_province_hourly_hits: (
        "access_log",
        traffic_sql.HOURLY_PROVINCE_HITS,
    ),
    traffic.stream_address_bursts: ("access_log", traffic_sql.ADDRESS_BURSTS),
    traffic.stream_visitor_sessions: ("access_log", traffic_sql.VISITOR_SESSIONS),
}


def shuffled_parts(source_dir, table_name, num_parts):
    rows = pq.read_table(table_path(source_dir, table_name))
    order = np.random.default_rng(4).permutation(len(rows))
    return [rows.take(indices) for indices in np.array_split(order, num_parts)]


def remove_last_commit(stream_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    for commits_dir in stream_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_out_of_order_and_replayed_batches_do_not_change_results(
    spark, awkward_dir, tmp_path, stream
):
    (table_name, expected_sql), stream_dir = STREAMS[stream], tmp_path / "stream"
    add_file(tmp_path, "ip_rules", pq.read_table(table_path(awkward_dir, "ip_rules")))
    *initial_parts, last_part = shuffled_parts(awkward_dir, table_name, 3)
    for part in initial_parts:
        add_file(tmp_path, table_name, part)
    stream(spark, str(tmp_path), str(stream_dir), ONE_FILE_PER_BATCH)
    remove_last_commit(stream_dir)
    add_file(tmp_path, table_name, last_part)
    result_df = stream(spark, str(tmp_path), str(stream_dir), ONE_FILE_PER_BATCH)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, expected_sql, awkward_dir)


@pytest.mark.parametrize(
    "commit", [3, 4], ids=["before the counts", "before the ledger"]
)
def test_hits_are_counted_exactly_once_after_mid_batch_crash(
    spark, small_dir, tmp_path, crash, commit
):
    add_file(tmp_path, "ip_rules", pq.read_table(table_path(small_dir, "ip_rules")))
    for part in shuffled_parts(small_dir, "access_log", 2):
        add_file(tmp_path, "access_log", part)
    args = (spark, str(tmp_path), str(tmp_path / "stream"), ONE_FILE_PER_BATCH)
    with crash(before_commit=commit):
        traffic.stream_province_hourly_hits(*args)
    result_df = traffic.stream_province_hourly_hits(*args)
    assert_matches_sql(result_df, traffic_sql.HOURLY_PROVINCE_HITS, small_dir)


def test_late_requests_merge_multi_day_sessions(spark, tmp_path):
    times = [
        datetime(2025, 3, 3, 23) + timedelta(minutes=30 * step) for step in range(300)
    ]
    rows = access_rows(log_line(str(time)) for time in times)
    late_rows = [rows.pop(280), rows.pop(47)]
    for batch in (rows, late_rows[:1], late_rows[1:]):
        data_dir = write_tables(tmp_path, access_log=batch)
        sessions_df = traffic.stream_visitor_sessions(
            spark, data_dir, str(tmp_path / "stream")
        )
    assert_same_rows(sessions_df, [("v1", times[0], times[-1], 300)])


def test_batch_writes_only_changed_sessions(spark, tmp_path):
    stream_dir = tmp_path / "stream"
    first_batch = access_rows(log_line(visitor=f"v{i}") for i in range(50))
    for batch in (
        first_batch,
        access_rows([log_line("2025-03-10 12:10:00")], first_id=99),
    ):
        data_dir = write_tables(tmp_path, access_log=batch)
        assert (
            traffic.stream_visitor_sessions(spark, data_dir, str(stream_dir)).count()
            == 50
        )
    (second_write,) = stream_dir.glob("sessions/data/write=2-*")
    written_df = spark.read.parquet(str(second_write)).select("visitor", "n")
    assert_same_rows(written_df, [("v1", -1), ("v1", 2)])


@pytest.mark.parametrize(
    ("stream", "kept"),
    [
        (traffic.stream_address_bursts, "minutes"),
        (traffic.stream_visitor_sessions, "sessions"),
    ],
)
def test_small_late_batch_reads_only_nearby_hourly_partitions(
    spark, tmp_path, monkeypatch, without_broadcasts, stream, kept
):
    def make_hits(hour, first_id, count):
        time = datetime(2025, 3, 10) + timedelta(hours=hour)
        return access_rows([log_line(str(time))] * count, first_id)

    args = spark, str(tmp_path), str(tmp_path / "stream")
    initial_rows = [row for hour in range(48) for row in make_hits(hour, 50 * hour, 49)]
    write_tables(tmp_path, access_log=initial_rows)
    stream(*args)
    original_read = StoredTable.read
    scanned_files = []

    def spy_read(table, only=None):
        df = original_read(table, only)
        scanned_files.extend(
            file for file in df.inputFiles() if only and f"/{kept}/" in file
        )
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    write_tables(tmp_path, access_log=make_hits(20, 9999, 1))
    result_df = stream(*args)
    assert len(scanned_files) == 3 and result_df.filter("n = 50").count() > 0
    assert_matches_sql(result_df, STREAMS[stream][1], tmp_path)


def test_outranked_teacher_is_removed_from_top_n(spark, tmp_path):
    for teachers in ("aab", "bb"):
        visits = number_lines((url(f"java/{teacher}") for teacher in teachers), NOON)
        data_dir = write_tables(tmp_path, visit_log=visits)
        top_df = running_totals.stream_top_teachers(
            spark, data_dir, str(tmp_path / "s"), limit=1
        )
    assert_same_rows(top_df, [("java", 1, "b", 3)])


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    data_dir = write_tables(tmp_path, country_lines=[(1, "cn,a")])
    stream_dir = str(tmp_path / "s")
    appends.stream_country_labels(spark, data_dir, stream_dir)
    write_tables(tmp_path, country_lines=[(2, "us,b")])
    os.utime(max((tmp_path / "country_lines.parquet").iterdir()), (1e9, 1e9))
    assert appends.stream_country_labels(spark, data_dir, stream_dir).count() == 2


def test_stream_quarantines_malformed_lines(spark, tmp_path):
    data_dir = write_tables(tmp_path, country_lines=number_lines(["cn,a", "cn,", None]))
    appends.stream_country_labels(spark, data_dir, str(tmp_path / "stream"))
    malformed_df = spark.read.parquet(str(tmp_path / "stream" / "malformed"))
    assert_same_rows(malformed_df.select("line_id", "line"), [(2, "cn,"), (3, None)])
