"""Reports on records tagged with a country code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.operators.joins import dictionary_lookup
from campustally.operators.ranking import (
    count_by,
    grand_total,
    top_n_by_count,
    with_group_total,
)
from campustally.records.bad_lines import SKIP
from campustally.records.formats import parse_country_records
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table

# Chinese country names by code (China, United States, Japan), and the label for any other code.
COUNTRY_NAMES = {"cn": "中国", "us": "美国", "jp": "日本"}
OTHER_COUNTRY = "其他"


def read_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return SKIP.screen(
        parse_country_records(read_table(spark, data_dir, "country_lines"))
    )


def with_country_label(
    df: DataFrame,
    code_col: str = "code",
    country_names: Mapping[str, str] | DataFrame = COUNTRY_NAMES,
    default: str = OTHER_COUNTRY,
) -> DataFrame:
    """Add the country name as ``label``. Code matching is case- and whitespace-sensitive."""
    return dictionary_lookup(df, code_col, country_names, default)


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes missing from ``COUNTRY_NAMES``, with their ``share`` of all records."""
    code_counts = count_by(read_country_records(spark, data_dir), "code")
    counts = materialize(code_counts, "country-codes").rows
    unknown_codes = counts.filter(~F.col("code").isin(list(COUNTRY_NAMES)))
    return unknown_codes.withColumn("share", F.col("n") / grand_total(counts))


def top_payloads_per_country(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each country's most frequent payloads, with its ``total`` record count."""
    counts = count_by(
        with_country_label(read_country_records(spark, data_dir)), "label", "payload"
    )
    return with_group_total(
        top_n_by_count(counts, ["label"], "payload", limit), counts, ["label"]
    )
