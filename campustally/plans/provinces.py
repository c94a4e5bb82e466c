"""Traffic reports based on IP geolocation.

A *hit* is an access log line with a client IP address; resent lines are not deduplicated. Its
province comes from the first rule whose range contains the address. Unmatched hits are grouped
under a null province.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.geomean import geometric_mean, register_geometric_mean
from campustally.operators.ranges import range_join
from campustally.operators.ranking import (
    count_by,
    grand_total,
    top_n_by_count,
    with_group_total,
)
from campustally.operators.sketches import estimate_distinct
from campustally.plans.ip_rules import build_ip_lookup, read_rules
from campustally.records.access_log import parse_requests, parse_valid_requests
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table
from campustally.sources.views import run_query

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def read_hits(
    spark: SparkSession, data_dir: str, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Read the hits whose ``required`` columns are all non-null."""
    access_log = read_table(spark, data_dir, "access_log")
    return parse_valid_requests(access_log, "ip_num", *required, optional=optional)


def with_province(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``province`` of each row's ``ip_num``."""
    return build_ip_lookup(read_rules(df.sparkSession, data_dir)).label(df, "ip_num")


def access_address_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's raw client IP address and its numeric value, or null if invalid."""
    parsed = parse_requests(
        read_table(spark, data_dir, "access_log"), optional=("ip", "ip_num")
    )
    return parsed.select("line_id", "ip", "ip_num")


def ip_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hit to every rule whose range contains its IP address."""
    rules = read_rules(spark, data_dir).selectExpr(
        "line_id AS rule_line_id", "start_num", "end_num", "province"
    )
    matches = range_join(read_hits(spark, data_dir), "ip_num", rules)
    return matches.select("line_id", "ip_num", "rule_line_id", "province")


def ip_range_lookup(
    spark: SparkSession, data_dir: str, on_miss: str = "keep"
) -> DataFrame:
    """Look up a single province for each hit. ``on_miss`` is ``keep``, ``drop`` or ``fail``."""
    hits = read_hits(spark, data_dir).select("line_id", "ip_num")
    return build_ip_lookup(read_rules(spark, data_dir)).label(hits, "ip_num", on_miss)


def province_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per province."""
    return count_by(with_province(read_hits(spark, data_dir), data_dir), "province")


def top_teachers_per_province(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the most requested teachers per province and subject."""
    hits = with_province(read_hits(spark, data_dir, "subject", "teacher"), data_dir)
    counts = count_by(hits, "province", "subject", "teacher")
    return top_n_by_count(counts, ["province", "subject"], "teacher", limit)


def province_subject_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's ``share`` of a province's page hits and ``lift`` over all traffic."""
    hits = with_province(read_hits(spark, data_dir, "subject"), data_dir)
    counts = materialize(count_by(hits, "province", "subject"), "subject-hits").rows
    shares = with_group_total(counts, counts, ["province"]).selectExpr(
        "province", "subject", "n", "n / total AS share"
    )
    overall_share = F.col("total") / grand_total(counts)
    with_subject_total = with_group_total(shares, counts, ["subject"])
    return with_subject_total.withColumn("lift", F.col("share") / overall_share).drop(
        "total"
    )


def province_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hits and exact distinct IP counts to the levels ``city``, ``province`` and ``all``.

    Each IP address maps to one city, so both metrics are additive after aggregating by address.
    """
    ip_counts = count_by(read_hits(spark, data_dir), "ip_num")
    geolocated = build_ip_lookup(
        read_rules(spark, data_dir), ["province", "city"]
    ).label(ip_counts, "ip_num")
    totals = geolocated.rollup("province", "city").agg(
        F.expr("decode(grouping_id(), 0, 'city', 1, 'province', 'all') AS level"),
        F.sum("n").alias("n"),
        F.count("*").alias("addresses"),
    )
    # A rollup over empty input produces no grand total row.
    zero_total = spark.sql("SELECT NULL, NULL, 'all', 0, 0")
    return (
        totals.union(zero_total)
        .groupBy("level", "province", "city")
        .agg(F.sum("n").alias("n"), F.sum("addresses").alias("addresses"))
    )


def top_addresses_per_province(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each province's top IP addresses and their ``share`` of hits, to detect proxies."""
    ip_counts = with_province(count_by(read_hits(spark, data_dir), "ip_num"), data_dir)
    top_ips = top_n_by_count(ip_counts, ["province"], "ip_num", limit)
    with_total = with_group_total(top_ips, ip_counts, ["province"])
    return with_total.selectExpr(
        "province", "rank", "ip_num", "n", "n / total AS share"
    )


def province_response_geomean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits per province, with the count and geometric mean of positive response times."""
    hits = with_province(read_hits(spark, data_dir, optional=("millis",)), data_dir)
    cleaned_hits = hits.withColumn(
        "millis", F.when(F.col("millis") > 0, F.col("millis"))
    )
    return cleaned_hits.groupBy("province").agg(
        F.count("*").alias("n"),
        F.count("millis").alias("timed"),
        geometric_mean("millis").alias("gm_millis"),
    )


def collector_slowness_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge server's latency, normalized for the provinces it serves.

    ``slowness`` is the geometric mean of its response times, each divided by the geometric mean
    for the hit's province, so 1 is the baseline. The view ``timed_hits`` and the function ``gm``
    remain registered in the session.
    """
    hits = with_province(
        read_hits(spark, data_dir, "millis").filter("millis > 0"), data_dir
    )
    register_geometric_mean(spark)
    # The log is scanned once; the window runs over one row per collector and province.
    return run_query(
        spark,
        """
        WITH served AS (
            SELECT collector, province, count(*) AS hits, sum(gm_log(millis)) AS logs
            FROM timed_hits GROUP BY collector, province
        ),
        compared AS (
            SELECT *, hits * sum(logs) OVER same / sum(hits) OVER same AS usual_logs
            FROM served WINDOW same AS (PARTITION BY province)
        )
        SELECT collector, sum(hits) AS n, gm(sum(logs) / sum(hits)) AS gm_millis,
            gm(sum(logs - usual_logs) / sum(hits)) AS slowness
        FROM compared GROUP BY collector
        """,
        timed_hits=hits,
    )


def approx_addresses_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and estimate distinct IP addresses per province. Only sketches are shuffled."""
    hits = with_province(read_hits(spark, data_dir), data_dir)
    return hits.groupBy("province").agg(
        F.count("*").alias("n"), estimate_distinct("ip_num").alias("addresses")
    )


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per province, with a rank error of at most 0.05%."""
    hits = with_province(
        read_hits(spark, data_dir, "millis").filter("millis >= 0"), data_dir
    )
    summary = hits.groupBy("province").agg(
        F.count("*").alias("n"),
        F.percentile_approx("millis", list(QUANTILES.values()), 2000).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return summary.select("province", "n", *quantile_columns)
