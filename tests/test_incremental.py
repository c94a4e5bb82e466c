"""Stored tables must be independent of batch boundaries, replays and interruptions."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from campustally.jobs import incremental, incremental_sql
from campustally.jobs.loads import IncrementalSource, apply_batch
from campustally.sources.stored import superseded_folders
from campustally.sources.tables import table_path
from tests.building import (
    NOON,
    access_rows,
    add_file,
    parse_utc,
    log_line,
    number_lines,
    rule_line,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS = {
    incremental.word_count_incremental_merge: (
        "text_lines",
        incremental_sql.DATED_WORD_COUNTS,
    ),
    incremental.province_daily_refresh: (
        "access_log",
        incremental_sql.DAILY_PROVINCE_HITS,
    ),
    incremental.person_upsert: ("person_lines", incremental_sql.CURRENT_PERSONS),
}


@pytest.mark.parametrize("job", JOBS)
def test_interrupted_job_resumes_with_different_batch_count(
    spark, small_dir, tmp_path, crash, job
):
    _, expected_sql = JOBS[job]
    with crash(before_commit=2):
        job(spark, small_dir, str(tmp_path), loads=4)
    assert_matches_sql(
        job(spark, small_dir, str(tmp_path), loads=1), expected_sql, small_dir
    )
    assert_matches_sql(job(spark, small_dir, str(tmp_path)), expected_sql, small_dir)
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2


@pytest.mark.parametrize("job", JOBS)
def test_late_arriving_rows_are_included(spark, small_dir, tmp_path, crash, job):
    (table_name, expected_sql), args = JOBS[job], (
        spark,
        str(tmp_path),
        str(tmp_path / "table"),
    )
    add_file(tmp_path, "ip_rules", pq.read_table(table_path(small_dir, "ip_rules")))
    rows = pq.read_table(table_path(small_dir, table_name))
    batch_ids = np.random.default_rng(8).integers(3, size=len(rows))
    add_file(tmp_path, table_name, rows.filter(batch_ids == 0))
    job(*args)
    add_file(tmp_path, table_name, rows.filter(batch_ids == 1))
    with crash(before_commit=2):
        job(*args)
    add_file(tmp_path, table_name, rows.filter(batch_ids == 2))
    assert_matches_sql(job(*args), expected_sql, small_dir)


def test_apply_batch_is_idempotent(spark, tmp_path):
    rows = [(day, "f", parse_utc(f"2025-03-0{day}"), "a") for day in (1, 2, 3)]
    source = IncrementalSource(
        spark, write_tables(tmp_path, text_lines=rows), "text_lines", "received_at"
    )
    table = incremental.word_count_table(spark, str(tmp_path / "counts"))
    first, second, _ = source.pending(table, 3)
    for batch in (first, first, second, first, second):
        apply_batch(table, batch, incremental.merge_word_counts)
    assert_same_rows(table.read().select("word", "n"), [("a", 2)])


def test_ingested_file_can_be_deleted_but_not_modified(spark, tmp_path):
    args = spark, str(tmp_path), str(tmp_path / "counts")
    write_tables(tmp_path, text_lines=[(1, "f", NOON, "a"), (2, "f", None, "a")])
    (original_file,) = (tmp_path / "text_lines.parquet").iterdir()
    file = original_file.rename(original_file.with_name("odd [name] 100%.parquet"))
    incremental.word_count_incremental_merge(*args)
    pq.write_table(pq.read_table(file)[:0], file)
    with pytest.raises(ValueError, match="has changed"):
        incremental.word_count_incremental_merge(*args)
    file.unlink()
    counts_df = incremental.word_count_incremental_merge(*args)
    assert_same_rows(counts_df.select("word", "n"), [("a", 2)])


@pytest.mark.parametrize(
    ("job", "between"),
    [
        (incremental.word_count_incremental_merge, ("f", NOON)),
        (incremental.person_upsert, (NOON,)),
    ],
)
def test_small_batch_writes_only_affected_keys(spark, tmp_path, job, between):
    rows = number_lines((f"{n} {n} {n} {n}" for n in (*range(50), 7)), *between)
    for batch in rows[:50], rows[50:]:
        data_dir = write_tables(tmp_path, **{JOBS[job][0]: batch})
        assert job(spark, data_dir, str(tmp_path / "table"), loads=1).count() == 50
    (second_write,) = tmp_path.glob("table/data/write=2-*")
    assert spark.read.parquet(str(second_write)).count() == 1


def test_lists_folders_superseded_by_later_runs(spark, tmp_path):
    write_tables(tmp_path, ip_rules=number_lines([rule_line(0, 2**32, "A")]))
    for line_id in (1, 2, 3):
        data_dir = write_tables(tmp_path, access_log=access_rows([log_line()], line_id))
        incremental.province_daily_refresh(spark, data_dir, str(tmp_path / "daily"))
    (superseded,) = superseded_folders(spark, str(tmp_path / "daily")).collect()
    assert "/data/write=1-" in superseded.path and superseded.size > 0


def test_late_hit_rewrites_only_its_date_partition(spark, tmp_path):
    def make_hit(line_id, request_day, received_day):
        return (
            line_id,
            "edge",
            parse_utc(f"2025-03-{received_day}"),
            log_line(f"2025-03-{request_day} 00:00:00"),
        )

    data_dir = str(tmp_path)
    table_dir = str(tmp_path / "daily")
    rules = number_lines([rule_line(0, 2**32, "A")])
    write_tables(
        tmp_path, ip_rules=rules, access_log=[make_hit(1, 10, 10), make_hit(2, 11, 11)]
    )
    incremental.province_daily_refresh(spark, data_dir, table_dir, loads=1)
    unaffected_files = (
        incremental.daily_hits_table(spark, table_dir)
        .read([date(2025, 3, 11)])
        .inputFiles()
    )

    write_tables(tmp_path, access_log=[make_hit(3, 10, 20), make_hit(3, 10, 20)])
    daily_df = incremental.province_daily_refresh(spark, data_dir, table_dir, loads=1)
    assert_same_rows(
        daily_df, [(date(2025, 3, 10), "A", 2), (date(2025, 3, 11), "A", 1)]
    )
    assert set(unaffected_files) < set(daily_df.inputFiles())
