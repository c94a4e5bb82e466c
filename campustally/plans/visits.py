"""Reports on the URL log. A *visit* is a page URL line; resent lines are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.times import utc_week_start
from campustally.operators.ranking import count_by, top_n_by_count
from campustally.records.bad_lines import SKIP
from campustally.records.formats import parse_visits
from campustally.sources.scratch import materialize
from campustally.sources.sinks import write_parquet
from campustally.sources.tables import read_table

# The subjects that are reported on by default.
LISTED_SUBJECTS = ("bigdata", "java", "php")


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return SKIP.screen(parse_visits(read_table(spark, data_dir, "visit_log")))


def rank_teachers(counts: DataFrame, limit: int) -> DataFrame:
    """Return each subject's most visited teachers, given visit counts per subject and teacher."""
    return top_n_by_count(counts, ["subject"], "teacher", limit)


def visit_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject and teacher from each line; both are null if it is not a visit."""
    parsed = parse_visits(read_table(spark, data_dir, "visit_log"))
    return parsed.select("line_id", "subject", "teacher")


def visits_of_listed_subjects(
    spark: SparkSession, data_dir: str, subjects: Sequence[str] = LISTED_SUBJECTS
) -> DataFrame:
    """Return the visits to the given ``subjects``."""
    filtered = read_visits(spark, data_dir).filter(
        F.col("subject").isin(list(subjects))
    )
    return filtered.selectExpr(
        "line_id AS visit_id", "logged_at AS visited_at", "subject", "teacher"
    )


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects that were visited."""
    return read_visits(spark, data_dir).select("subject").distinct()


def teacher_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per subject and teacher."""
    return count_by(read_visits(spark, data_dir), "subject", "teacher")


def top_teachers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the most visited teachers per subject."""
    return rank_teachers(teacher_visit_counts(spark, data_dir), limit)


def visit_reports_from_shared_counts(
    spark: SparkSession,
    data_dir: str,
    counts_path: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Count visits and distinct pages per subject, per teacher and overall in one scan of the log.

    The counts shared by the three reports are written to ``counts_path``, or to scratch storage.
    """
    counts = teacher_visit_counts(spark, data_dir)
    if counts_path:
        counts = write_parquet(counts, counts_path, mode)
    else:
        counts = materialize(counts, "visit-counts").rows
    aggregates = (F.zeroifnull(F.sum("n")).alias("n"), F.count("*").alias("pairs"))
    reports = counts.agg(
        F.lit("all").alias("report"), F.lit("").alias("item"), *aggregates
    )
    for column in ("subject", "teacher"):
        reports = reports.union(counts.groupBy(F.lit(column), column).agg(*aggregates))
    return reports


def weekly_teacher_ranks(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each subject's top teachers per UTC week, with their rank in the previous week.

    The previous rank can exceed ``limit``. It is computed by counting the teachers ranked at or
    above each one, which avoids sorting all of a subject's teachers in a single task.
    """
    visits = read_visits(spark, data_dir).filter("logged_at IS NOT NULL")
    week_start = utc_week_start(F.col("logged_at")).alias("week_start")
    counts = materialize(
        count_by(visits, week_start, "subject", "teacher"), "weekly-counts"
    ).rows
    group_keys = ["week_start", "subject"]
    previous_counts = counts.withColumn("week_start", F.date_add("week_start", 7))

    weekly_top = top_n_by_count(counts, group_keys, "teacher", limit).join(
        previous_counts.withColumnRenamed("n", "n_before"),
        [*group_keys, "teacher"],
        "left",
    )
    weekly_top = materialize(weekly_top, "weekly-leaders")
    peer_counts = previous_counts.withColumnsRenamed(
        {"teacher": "rival", "n": "rival_n"}
    )
    ranks_at_or_above = (
        "rival_n > n_before OR (rival_n = n_before AND rival <= teacher)"
    )
    previous_ranks = (
        peer_counts.join(weekly_top.for_join(), group_keys)
        .filter(ranks_at_or_above)
        .groupBy(*group_keys, "rank")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return weekly_top.rows.join(previous_ranks, [*group_keys, "rank"], "left").drop(
        "n_before"
    )
