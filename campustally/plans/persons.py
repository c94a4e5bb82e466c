"""Reports on person records, which have an id, a name, an age and the score ``fv``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.operators.ordering import with_row_number
from campustally.operators.ranking import top_n
from campustally.records.bad_lines import SET_ASIDE, SKIP, BadLines
from campustally.records.formats import parse_persons
from campustally.sources.tables import read_table
from campustally.sources.text import lines_from
from campustally.sources.views import register_and_read_view

PERSON_COLUMNS = ("id", "name", "age", "fv")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return SKIP.screen(parse_persons(read_table(spark, data_dir, "person_lines")))


def load_persons(
    spark: SparkSession,
    lines: DataFrame | Iterable[str],
    view_name: str = "person",
    bad_lines: BadLines = SET_ASIDE,
) -> DataFrame:
    """Parse ``lines`` as person records, register them as a temporary view and return its rows."""
    lines = lines if isinstance(lines, DataFrame) else lines_from(spark, lines)
    return register_and_read_view(
        bad_lines.screen(parse_persons(lines)).select(*PERSON_COLUMNS), view_name
    )


def person_view_load(
    spark: SparkSession, data_dir: str, bad_lines: BadLines = SET_ASIDE
) -> DataFrame:
    """Load the typed person records into the temporary view ``person`` and return them."""
    return load_persons(
        spark, read_table(spark, data_dir, "person_lines"), bad_lines=bad_lines
    )


def persons_in_score_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person record a row number, ``place``, by ascending score, then input order."""
    numbered = with_row_number(
        read_persons(spark, data_dir).drop("exported_at"), ["fv", "line_id"]
    )
    return numbered.select("place", "line_id", *PERSON_COLUMNS)


def top_persons_per_age(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top ids per age, deduplicated to each id's highest-scoring record at that age."""
    sort_key = F.struct("fv", F.bitwise_not("line_id").alias("earliness"), "name")
    best_records = (
        read_persons(spark, data_dir)
        .groupBy("age", "id")
        .agg(F.max(sort_key).alias("best"))
    )
    persons = best_records.select("age", "id", "best.name", "best.fv")
    return top_n(persons, ["age"], [F.desc("fv"), "id"], limit)
