"""Jobs for simple text formats: country codes, delimited records with a schema, and numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campustally.functions.geomean import register_geometric_mean
from campustally.plans.countries import COUNTRY_NAMES, OTHER_COUNTRY, with_country_label
from campustally.records.bad_lines import SET_ASIDE, BadLines
from campustally.records.delimited import parse_delimited
from campustally.records.formats import parse_country_records
from campustally.sources.text import read_lines
from campustally.sources.views import run_query, register_and_read_view


def label_countries(
    spark: SparkSession,
    input_path: str,
    names: Mapping[str, str] | DataFrame = COUNTRY_NAMES,
    default: str = OTHER_COUNTRY,
    bad_lines: BadLines = SET_ASIDE,
) -> DataFrame:
    """Parse ``code,payload`` lines and return each record's country ``label`` and ``payload``."""
    records = bad_lines.screen(parse_country_records(read_lines(spark, input_path)))
    return with_country_label(records, "code", names, default).select(
        "label", "payload"
    )


def load_delimited(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    separator: str = " ",
    view: str = "records",
    bad_lines: BadLines = SET_ASIDE,
) -> DataFrame:
    """Register delimited text files as a view with the given schema and return its rows."""
    parsed = parse_delimited(read_lines(spark, input_path), separator, schema)
    return register_and_read_view(bad_lines.screen(parsed), view)


def geometric_mean_of_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Compute the geometric mean of all numbers in text files using SQL.

    Non-numeric lines are skipped. The input view ``measurements`` and the function ``gm`` remain
    registered in the session.
    """
    register_geometric_mean(spark)
    return run_query(
        spark,
        """
        SELECT count(x) AS n, gm(avg(gm_log(x)), sum(gm_sign(x)), max(abs(x))) AS gm
        FROM (SELECT text_to_number(line) AS x FROM measurements)
        """,
        measurements=read_lines(spark, input_path),
    )
