"""Jobs that compute teacher popularity from text files of visited URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.text import tuple_text
from campustally.plans.visits import LISTED_SUBJECTS, rank_teachers
from campustally.records.bad_lines import SET_ASIDE, BadLines
from campustally.records.formats import parse_visits
from campustally.sources.folders import ManagedFolder
from campustally.sources.scratch import materialize
from campustally.sources.sinks import check_path_save_mode, write_text_by_key
from campustally.sources.text import read_lines


def write_top_teachers(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    limit: int = 3,
    bad_lines: BadLines = SET_ASIDE,
    mode: str | None = None,
) -> DataFrame:
    """Find each subject's most visited teachers and write one text file per subject.

    Lines have the format ``(subject,(teacher,n))`` and are sorted by rank. Visit counts for all
    teachers are checkpointed to a new Parquet directory under ``checkpoint_path``, as the rows
    where ``problem`` is null.
    """
    check_path_save_mode(spark, output_path, mode)
    visits = parse_visits(read_lines(spark, input_path))
    counts_path = ManagedFolder(spark, checkpoint_path, "visit-counts").path
    counts = bad_lines.count(visits, "subject", "teacher", path=counts_path)
    ranking = materialize(rank_teachers(counts, limit), "ranking").rows
    line = tuple_text("subject", tuple_text("teacher", "n"))
    write_text_by_key(ranking, line, "subject", "rank", output_path, mode)
    return ranking


def top_teachers_of_subjects(
    spark: SparkSession,
    input_path: str,
    subjects: Sequence[str] = LISTED_SUBJECTS,
    limit: int = 2,
    bad_lines: BadLines = SET_ASIDE,
) -> DataFrame:
    """Find the most visited teachers for each of the given subjects in a single pass."""
    parsed = parse_visits(read_lines(spark, input_path))
    filtered = parsed.filter(
        F.col("subject").isin(list(subjects)) | F.col("problem").isNotNull()
    )
    return rank_teachers(bad_lines.count(filtered, "subject", "teacher"), limit)


def group_teachers_by_subject(
    spark: SparkSession, input_path: str, bad_lines: BadLines = SET_ASIDE
) -> DataFrame:
    """List each subject's teachers with their visit counts, most visited first.

    Visits are aggregated before being collected into arrays, so row size scales with the subject's
    distinct teachers, not its traffic. ``teacher_visit_counts`` returns the same data as flat rows.
    """
    counts = bad_lines.count(
        parse_visits(read_lines(spark, input_path)), "subject", "teacher"
    )
    sorted_counts = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "teacher"))
    )
    teachers = F.transform(
        sorted_counts,
        lambda x: F.struct(x.teacher.alias("teacher"), (-x.minus_n).alias("n")),
    )
    return counts.groupBy("subject").agg(teachers.alias("teachers"))
