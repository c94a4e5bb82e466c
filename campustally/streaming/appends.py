"""Streams that append parsed records. Malformed lines go to the Parquet folder ``malformed``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from campustally.functions.times import utc_date
from campustally.plans.countries import with_country_label
from campustally.records.bad_lines import SKIP
from campustally.records.formats import parse_country_records, parse_visits
from campustally.sources.scratch import new_scratch_folder
from campustally.sources.stored import StoredTable
from campustally.streaming.ledger import build_dedup_writer
from campustally.streaming.runner import AVAILABLE_NOW, Pace, run_streams, stream_table


def _build_malformed_writer(parsed_df: DataFrame, folder: str) -> DataStreamWriter:
    malformed_df = parsed_df.filter("problem IS NOT NULL").select(
        "line_id", "line", "problem"
    )
    return malformed_df.writeStream.format("parquet").option(
        "path", f"{folder}/malformed"
    )


def visit_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "line_id bigint, logged_at timestamp_ltz, subject string, teacher string, day date"
    return StoredTable(spark, f"{folder}/visits", schema, "day")


def stream_visits_once(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream visits from the URL log into a table, deduplicating by ``line_id``."""
    folder = folder or new_scratch_folder(spark, "visit-stream").path
    table = visit_table(spark, folder)
    parsed_df = parse_visits(stream_table(spark, data_dir, "visit_log", pace))
    visits_df = SKIP.screen(parsed_df).withColumn("day", utc_date(F.col("logged_at")))
    writer = build_dedup_writer(visits_df, table)
    run_streams(
        spark,
        folder,
        pace,
        visits=writer,
        malformed=_build_malformed_writer(parsed_df, folder),
    )
    return table.read().drop("day")


def stream_country_labels(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each record, labelled with its country, to the JSON Lines folder ``labelled``."""
    folder = folder or new_scratch_folder(spark, "country-stream").path
    path = f"{folder}/labelled"
    parsed_df = parse_country_records(
        stream_table(spark, data_dir, "country_lines", pace)
    )
    labelled_df = with_country_label(SKIP.screen(parsed_df)).select(
        "line_id", "label", "payload"
    )
    writer = labelled_df.writeStream.format("json").option("path", path)
    run_streams(
        spark,
        folder,
        pace,
        labelled=writer,
        malformed=_build_malformed_writer(parsed_df, folder),
    )
    return spark.read.schema(labelled_df.schema).json(path, mode="FAILFAST")
