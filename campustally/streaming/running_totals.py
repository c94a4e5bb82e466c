"""Running aggregates over all input so far. The state store holds one row per result row."""

from pyspark.sql import DataFrame, SparkSession

from campustally.operators.ranking import count_by
from campustally.plans.measurements import compute_geomeans_by_file
from campustally.plans.visits import rank_teachers
from campustally.plans.words import count_words
from campustally.records.bad_lines import SKIP
from campustally.records.formats import parse_visits
from campustally.sources.scratch import new_scratch_folder
from campustally.sources.stored import StoredTable, keep_latest_by
from campustally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_update_writer,
    run_streams,
    stream_table,
)


def word_count_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "word string, n bigint"
    return StoredTable(
        spark, f"{folder}/counts", schema, combine=keep_latest_by("word")
    )


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count per word. Each batch writes only the updated counts."""
    folder = folder or new_scratch_folder(spark, "word-stream").path
    table = word_count_table(spark, folder)
    counts_df = count_words(stream_table(spark, data_dir, "text_lines", pace))
    run_streams(
        spark, folder, pace, counts=build_update_writer(counts_df, table, table.append)
    )
    return table.read()


def file_mean_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "file_name string, n bigint, gm double"
    return StoredTable(
        spark, f"{folder}/means", schema, combine=keep_latest_by("file_name")
    )


def stream_geometric_mean(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running geometric mean per measurement file. A file's lines may span batches."""
    folder = folder or new_scratch_folder(spark, "mean-stream").path
    table = file_mean_table(spark, folder)
    means_df = compute_geomeans_by_file(
        stream_table(spark, data_dir, "number_lines", pace)
    )
    run_streams(
        spark, folder, pace, means=build_update_writer(means_df, table, table.append)
    )
    return table.read()


def leaderboard_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "subject string, rank int, teacher string, n bigint"
    return StoredTable(spark, f"{folder}/leaderboard", schema)


def stream_top_teachers(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limit: int = 3,
) -> DataFrame:
    """Maintain a leaderboard of the most visited teachers per subject.

    A teacher can only enter the leaderboard when their count increases, so each batch ranks just
    the updated counts together with the existing leaderboard.
    """
    folder = folder or new_scratch_folder(spark, "teacher-stream").path
    table = leaderboard_table(spark, folder)

    def update_leaderboard(batch_id: int, updates_df: DataFrame) -> None:
        candidates_df = updates_df.unionByName(table.read().drop("rank"))
        table.replace(
            batch_id,
            rank_teachers(keep_latest_by("subject", "teacher")(candidates_df), limit),
        )

    visits_df = SKIP.screen(
        parse_visits(stream_table(spark, data_dir, "visit_log", pace))
    )
    counts_df = count_by(visits_df, "subject", "teacher")
    run_streams(
        spark,
        folder,
        pace,
        leaderboard=build_update_writer(counts_df, table, update_leaderboard),
    )
    return table.read()
