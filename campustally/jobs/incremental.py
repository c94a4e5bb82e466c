"""Jobs that maintain tables incrementally by merging in new data.

Rerun a job with the same ``folder`` to ingest files added since the last run, regardless of their
row timestamps. If no folder is given, the job does a full load into scratch storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.times import utc_date
from campustally.jobs.loads import (
    IncrementalSource,
    IncrementalBatch,
    apply_pending_batches,
)
from campustally.operators.range_lookup import RangeLookup
from campustally.operators.ranking import count_by
from campustally.plans.ip_rules import build_ip_lookup, read_rules
from campustally.records.access_log import parse_valid_requests
from campustally.records.bad_lines import SET_ASIDE, BadLines
from campustally.records.formats import PERSON_SCHEMA, parse_persons, explode_words
from campustally.sources.scratch import materialize, new_scratch_folder
from campustally.sources.stored import StoredTable, net_counts


def word_count_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "word string, n bigint, first_seen timestamp_ltz, last_seen timestamp_ltz"
    return StoredTable(spark, folder, schema, combine=_merge_word_counts)


def _merge_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def merge_word_counts(table: StoredTable, load: IncrementalBatch) -> None:
    """Merge a batch of lines into the stored word counts, writing only the words in the batch."""
    new_words = explode_words(load.rows, "received_at").selectExpr(
        "word", "1L AS n", "received_at AS first_seen", "received_at AS last_seen"
    )
    table.append(load.position, _merge_word_counts(new_words), load.progress)


def word_count_incremental_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None, loads: int = 3
) -> DataFrame:
    """Update each word's count and first and last seen times without reprocessing old text."""
    table = word_count_table(
        spark, folder or new_scratch_folder(spark, "word-counts").path
    )
    source = IncrementalSource(spark, data_dir, "text_lines", "received_at")
    return apply_pending_batches(table, source, loads, merge_word_counts)


def daily_hits_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "request_date date, province string, n bigint"
    return StoredTable(spark, folder, schema, "request_date")


def merge_daily_hits(
    table: StoredTable, load: IncrementalBatch, provinces: RangeLookup
) -> None:
    """Merge a batch's hits into the daily counts, overwriting only the affected date partitions."""
    day = utc_date(F.col("request_time")).alias("request_date")
    # Redelivered lines keep their arrival time, so duplicates in one file set share a batch.
    hits = (
        parse_valid_requests(load.rows, "ip_num", "request_time")
        .select("line_id", day, "ip_num")
        .distinct()
    )
    counts = count_by(provinces.label(hits, "ip_num"), "request_date", "province")
    with materialize(counts, "new-counts") as new_counts:
        (affected_dates,) = new_counts.rows.agg(F.collect_set("request_date")).first()
        totals = net_counts(new_counts.rows.unionByName(table.read(affected_dates)))
        table.replace(load.position, totals, affected_dates, load.progress)


def province_daily_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None, loads: int = 3
) -> DataFrame:
    """Update hit counts per UTC day and province, correcting past days for late-arriving data."""
    table = daily_hits_table(
        spark, folder or new_scratch_folder(spark, "daily-hits").path
    )
    source = IncrementalSource(
        spark, data_dir, "access_log", "received_at", resent_key="line_id"
    )
    provinces = build_ip_lookup(read_rules(spark, data_dir))
    return apply_pending_batches(
        table, source, loads, partial(merge_daily_hits, provinces=provinces)
    )


def person_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = f"{PERSON_SCHEMA}, exported_at timestamp_ltz, line_id bigint"
    return StoredTable(spark, folder, schema, combine=_get_latest_records)


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest = F.max(F.struct("exported_at", "line_id", "name", "age", "fv")).alias(
        "newest"
    )
    return records.groupBy("id").agg(latest).select("id", "newest.*")


def merge_persons(
    table: StoredTable, load: IncrementalBatch, bad_lines: BadLines = SET_ASIDE
) -> None:
    """Upsert a batch of person records by id. Late-arriving older exports have no effect."""
    records = bad_lines.screen(parse_persons(load.rows))
    table.append(load.position, _get_latest_records(records), load.progress)


def person_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: int = 3,
    bad_lines: BadLines = SET_ASIDE,
) -> DataFrame:
    """Upsert the latest record per person id by export time, breaking ties by highest line id."""
    table = person_table(spark, folder or new_scratch_folder(spark, "persons").path)
    source = IncrementalSource(spark, data_dir, "person_lines", "line_id")
    merge = partial(merge_persons, bad_lines=bad_lines)
    return apply_pending_batches(table, source, loads, merge).drop("line_id")
