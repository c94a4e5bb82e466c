"""Reports on visitors, identified by the cookie in their requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.times import utc_date
from campustally.operators.graphs import connected_components
from campustally.operators.ranking import count_by
from campustally.operators.sessions import events_to_spans, merge_spans
from campustally.operators.sketches import estimate_rolling_distinct
from campustally.plans.provinces import read_hits, with_province
from campustally.records.access_log import parse_valid_requests
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table

SESSION_GAP = timedelta(minutes=30)


def visitor_home_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's most frequent non-null province, breaking ties by ascending name."""
    hits = with_province(read_hits(spark, data_dir, "visitor"), data_dir)
    counts = count_by(hits.filter("province IS NOT NULL"), "visitor", "province")
    return counts.groupBy("visitor").agg(
        F.min(F.struct(-F.col("n"), "province"))["province"].alias("province"),
        F.max("n").alias("n"),
        F.sum("n").alias("total"),
        F.count("*").alias("provinces"),
    )


def visitor_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each visitor's hits, grouping consecutive hits at most ``gap`` apart.

    Resent lines are deduplicated. A session takes its province and subject from its first hit.
    """
    hits = read_hits(spark, data_dir, "visitor", "request_time", optional=("subject",))
    hit_columns = ("request_time", "line_id", "ip_num", "subject")
    deduplicated = (
        hits.select("visitor", *hit_columns)
        .distinct()
        .withColumn("first", F.struct(*hit_columns))
    )
    sessions = merge_spans(
        events_to_spans(deduplicated, "request_time"), "visitor", gap, least="first"
    )
    geolocated = with_province(
        sessions.select("*", "first.ip_num", "first.subject"), data_dir
    )
    return geolocated.select(
        "visitor", "started_at", "ended_at", "n", "province", "subject"
    )


def approx_subject_weekly_reach(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate distinct visitors per subject and UTC date over a rolling window of ``days``."""
    requests = parse_valid_requests(
        read_table(spark, data_dir, "access_log"), "visitor", "request_time", "subject"
    )
    dated_requests = requests.withColumn(
        "request_date", utc_date(F.col("request_time"))
    )
    reach = estimate_rolling_distinct(
        dated_requests, "subject", "request_date", "visitor", days
    )
    return reach.withColumnRenamed("estimate", "visitors")


def visitors_linked_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitors connected by shared IP addresses; ``group_id`` is the minimum visitor id."""
    # IP addresses are nodes too, so a proxy adds one edge per visitor rather than per pair. The
    # prefixes distinguish the two node types and make visitors sort first.
    edges = read_hits(spark, data_dir, "visitor").selectExpr(
        "concat('1', visitor) AS source", "concat('2', string(ip_num)) AS target"
    )
    components = connected_components(edges).filter(F.col("node").startswith("1"))
    visitors = components.selectExpr("substr(node, 2) AS visitor", "component")
    visitors = materialize(visitors, "components").rows
    groups = visitors.groupBy("component").agg(
        F.min("visitor").alias("group_id"), F.count("*").alias("group_size")
    )
    return visitors.join(materialize(groups, "groups").for_join(), "component").drop(
        "component"
    )
