"""Jobs that count hits per province from access log text files and an IP range file."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campustally.functions.addresses import register_ip_to_long
from campustally.jobs.steps import run_concurrently
from campustally.operators.ranges import RangeIndex
from campustally.plans.ip_rules import build_ip_lookup, find_rule_conflicts
from campustally.records.access_log import parse_requests
from campustally.records.bad_lines import SET_ASIDE, SKIP, BadLines
from campustally.records.formats import parse_ip_rules
from campustally.sources.scratch import new_scratch_folder
from campustally.sources.sinks import check_path_save_mode, write_json, write_parquet
from campustally.sources.text import read_lines, read_numbered_lines
from campustally.sources.views import run_query

logger = logging.getLogger(__name__)


def read_rule_file(
    spark: SparkSession, path: str, bad_lines: BadLines = SET_ASIDE
) -> DataFrame:
    """Read IP rules from text files, or from a table of numbered lines for a ``.parquet`` path."""
    return bad_lines.screen(_parse_rule_file(spark, path))


def _parse_rule_file(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    lines = spark.read.parquet(path) if is_parquet else read_numbered_lines(spark, path)
    return parse_ip_rules(lines)


def address_views(
    spark: SparkSession, log_path: str, bad_lines: BadLines
) -> dict[str, DataFrame]:
    """Build the DataFrames for views of access log hits by raw ``ip`` string.

    ``ip_access`` has one row per hit and is evaluated lazily. ``ip_hits`` has one row per IP with
    its hit count ``n``, so a high-traffic IP is looked up only once.
    """
    parsed = parse_requests(read_lines(spark, log_path), "ip_num", "ip").drop("ip_num")
    return {"ip_access": SKIP.screen(parsed), "ip_hits": bad_lines.count(parsed, "ip")}


def register_ip_to_province(rules: DataFrame) -> None:
    """Register ``ip_to_province(ip)`` and ``ip_to_long(ip)`` as temporary SQL functions."""
    register_ip_to_long(rules.sparkSession)
    build_ip_lookup(rules).register("ip_number_to_province", "province")
    rules.sparkSession.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ip_to_province(ip STRING) RETURNS STRING "
        "RETURN ip_number_to_province(ip_to_long(ip))"
    )


def count_province_hits(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    overlaps_path: str | None = None,
    bad_lines: BadLines = SET_ASIDE,
    mode: str | None = None,
) -> DataFrame:
    """Count hits per province, with a null province for IPs that match no rule.

    Rules need not be sorted. When rules overlap, the first in the file takes precedence, and the
    overlapping rules are written as Parquet to ``overlaps_path`` (default: scratch storage).
    """
    rule_lines = _parse_rule_file(spark, rules_path)
    rules = SKIP.screen(rule_lines)
    overlaps_path = overlaps_path or new_scratch_folder(spark, "rule-overlaps").path
    check_path_save_mode(spark, overlaps_path, mode)

    def validate_rules() -> None:
        conflicts = find_rule_conflicts(bad_lines.screen(rule_lines))
        if not write_parquet(conflicts, overlaps_path, mode).isEmpty():
            logger.warning(
                "Some address rules overlap; they are listed in %s", overlaps_path
            )

    def count_hits() -> DataFrame:
        parsed = parse_requests(read_lines(spark, log_path), "ip_num")
        return bad_lines.count(
            build_ip_lookup(rules).label(parsed, "ip_num"), "province"
        )

    return run_concurrently(spark, count_hits, validate_rules)[0]


def count_province_matches_in_sql(
    spark: SparkSession, log_path: str, rules_path: str, bad_lines: BadLines = SET_ASIDE
) -> DataFrame:
    """Count matching (hit, rule) pairs per province using a SQL range join.

    A hit counts once per matching rule, and unmatched hits are dropped. The function ``ip_to_long``
    and the views ``ip_access``, ``ip_hits``, ``ip_ranges`` and ``ip_range_buckets`` remain
    registered in the session.
    """
    rule_lines = parse_ip_rules(read_lines(spark, rules_path)).drop("city")

    def index_rules() -> tuple[DataFrame, RangeIndex]:
        rules = bad_lines.store(rule_lines)
        return rules, RangeIndex.of(rules)

    read_hits = partial(address_views, spark, log_path, bad_lines)
    hit_views, (rules, index) = run_concurrently(spark, read_hits, index_rules)
    register_ip_to_long(spark)
    join_hint = "BROADCAST" if index.is_small else "MERGE"
    # Pre-aggregate both sides so a high-traffic IP or heavily duplicated rule joins as one row.
    return run_query(
        spark,
        f"""
        WITH numbers AS (SELECT ip_to_long(ip) AS ip_num, n AS hits FROM ip_hits),
        probes AS (SELECT *, explode({index.buckets_sql("ip_num")}) AS bucket FROM numbers),
        rules AS (SELECT *, count(*) AS copies FROM ip_range_buckets GROUP BY ALL)
        SELECT /*+ {join_hint}(r) */ province, sum(hits * copies) AS n
        FROM probes p JOIN rules r ON p.bucket = r.bucket AND ip_num BETWEEN start_num AND end_num
        GROUP BY province
        """,
        ip_ranges=rules,
        ip_range_buckets=index.filed(),
        **hit_views,
    )


def write_province_hits_json(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    output_path: str,
    bad_lines: BadLines = SET_ASIDE,
    mode: str | None = None,
) -> DataFrame:
    """Count hits per province using a SQL lookup and write the counts as JSON Lines.

    Returns the contents of the output directory after the write. The function ``ip_to_province``
    and the views ``ip_access`` and ``ip_hits`` remain registered in the session.
    """
    check_path_save_mode(spark, output_path, mode)
    hit_views, _ = run_concurrently(
        spark,
        lambda: address_views(spark, log_path, bad_lines),
        lambda: register_ip_to_province(read_rule_file(spark, rules_path, bad_lines)),
    )
    sql = "SELECT ip_to_province(ip) AS province, sum(n) AS n FROM ip_hits GROUP BY province"
    return write_json(run_query(spark, sql, **hit_views), output_path, mode)
