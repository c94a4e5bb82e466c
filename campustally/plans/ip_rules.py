"""Loading, address lookups and data quality checks for IP range rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.operators.range_lookup import RangeLookup
from campustally.operators.range_sets import (
    flatten_ranges,
    find_overlapping_ranges,
    find_range_gaps,
    find_ranges_starting_inside,
)
from campustally.operators.ranges import range_join
from campustally.operators.ranking import count_by
from campustally.records.access_log import parse_valid_requests
from campustally.records.bad_lines import SET_ASIDE, SKIP, BadLines
from campustally.records.formats import parse_ip_rules
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table

RULE_COLUMNS = ("line_id", "start_num", "end_num", "province")
LAST_IPV4_NUMBER = 2**32 - 1


def read_rules(
    spark: SparkSession, data_dir: str, bad_lines: BadLines = SKIP
) -> DataFrame:
    return bad_lines.screen(parse_ip_rules(read_table(spark, data_dir, "ip_rules")))


def build_ip_lookup(
    rules: DataFrame, location_cols: Sequence[str] = ("province",)
) -> RangeLookup:
    """Build a numeric IP lookup. Where rules overlap, the earliest in the file takes precedence."""
    return RangeLookup.of(rules, "line_id", location_cols)


def find_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Return rules that start inside another rule, flagging whether their provinces match."""
    return find_ranges_starting_inside(rules.select(*RULE_COLUMNS), "line_id").select(
        "line_id",
        F.col("outer.line_id").alias("outer_line_id"),
        F.col("start_num").alias("overlap_start"),
        F.least("end_num", "outer.end_num").alias("overlap_end"),
        (F.col("province") == F.col("outer.province")).alias("same_province"),
    )


def ip_rules_load(
    spark: SparkSession, data_dir: str, bad_lines: BadLines = SET_ASIDE
) -> DataFrame:
    """Load the rules as typed columns, preserving duplicate, overlapping and reversed ranges."""
    return read_rules(spark, data_dir, bad_lines).select(*RULE_COLUMNS)


def ip_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of overlapping rules, flagging whether their provinces match."""
    rules = read_rules(spark, data_dir).select(*RULE_COLUMNS)
    return find_overlapping_ranges(rules, "line_id").selectExpr(
        "first.line_id AS first_line_id",
        "second.line_id AS second_line_id",
        "overlap_start",
        "overlap_end",
        "first.province = second.province AS same_province",
    )


def ip_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a conflict report covering every overlapping rule, with at most one row per rule."""
    return find_rule_conflicts(read_rules(spark, data_dir))


def ip_rules_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of disjoint ranges that preserves the IP-to-province mapping."""
    return flatten_ranges(read_rules(spark, data_dir), "line_id", "province")


def ip_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPv4 ranges not covered by any rule, with request and distinct address counts."""
    gaps = materialize(
        find_range_gaps(read_rules(spark, data_dir), 0, LAST_IPV4_NUMBER), "gaps"
    ).rows
    ip_counts = count_by(
        parse_valid_requests(read_table(spark, data_dir, "access_log"), "ip_num"),
        "ip_num",
    )
    gap_counts = (
        range_join(ip_counts, "ip_num", gaps)
        .groupBy("start_num")
        .agg(F.sum("n").alias("n"), F.count("*").alias("addresses"))
    )
    report = gaps.join(gap_counts, "start_num", "left").fillna(0, ["n", "addresses"])
    return report.withColumnsRenamed({"start_num": "gap_start", "end_num": "gap_end"})
