"""Parsers for visit URLs, IP rules, country records, persons, numbers and words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.functions.columns import with_pushdown_barrier
from campustally.functions.fields import parse_number, empty_as_null
from campustally.functions.text import words_of
from campustally.functions.urls import subject_of, teacher_of
from campustally.records.delimited import parse_delimited, with_problem

PERSON_SCHEMA = "id string, name string, age int, fv int"


def parse_visits(lines: DataFrame) -> DataFrame:
    """Parse one page URL per line into ``subject`` and ``teacher``."""
    page_columns = {
        "subject": subject_of(F.col("line")),
        "teacher": teacher_of(F.col("line")),
    }
    return with_problem(
        with_pushdown_barrier(lines.withColumns(page_columns), list(page_columns)),
        [("subject", "no page URL")],
    )


def parse_ip_rules(lines: DataFrame) -> DataFrame:
    """Parse pipe-separated IP ranges into ``start_num``, ``end_num``, ``province`` and ``city``.

    Both bounds are inclusive. The province may be empty; an empty or missing city is null.
    """
    schema = "start_num bigint, end_num bigint, province string, city string"
    rules = parse_delimited(
        lines, "|", schema, positions=(2, 3, 6, 7), optional=("city",)
    )
    return rules.withColumn("city", empty_as_null(F.col("city")))


def parse_country_records(lines: DataFrame) -> DataFrame:
    """Parse comma-separated records into the country ``code`` and the ``payload``."""
    return parse_delimited(lines, ",", "code string, payload string")


def parse_persons(lines: DataFrame) -> DataFrame:
    """Parse space-separated person records into ``id``, ``name``, ``age`` and the score ``fv``."""
    return parse_delimited(lines, " ", PERSON_SCHEMA)


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Parse one measurement per line into ``value``."""
    parsed = lines.withColumn("value", parse_number(F.col("line")))
    return with_problem(
        with_pushdown_barrier(parsed, ["value"]), [("value", "no number")]
    )


def explode_words(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each line into one row per ``word`` occurrence, retaining ``keep_columns``."""
    return lines.select(*keep_columns, F.explode(words_of(F.col("line"))).alias("word"))
