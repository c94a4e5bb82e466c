"""Recommendations of teacher pages that a visitor has not viewed yet.

Visitors tend to browse a few subjects and prefer the popular pages within each. A page's score is
therefore the visitor's share of requests in its subject, smoothed towards the global share, times
the page's share of the subject's audience. The order within a subject is the same for all visitors,
so only the top unseen pages of a few rankings are scored, avoiding a visitor-page cross join.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.models import DEFAULT_CUTOFF
from campustally.operators.ordering import with_row_number
from campustally.operators.ranking import count_by, grand_total, top_n
from campustally.plans.pages import PAGE_COLUMNS
from campustally.records.access_log import parse_valid_requests
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table

# Weight of the global popularity prior, as a pseudo-count of the visitor's own requests.
_PRIOR_REQUESTS = 1.0
# Sentinel key for the global ranking. Subjects never contain a slash, so it cannot collide.
_ALL_PAGES = "/"
# Number of top ranks tracked per visitor in each ranking.
_RANKING_HEAD_SIZE = 64


def teacher_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    limit: int = 5,
) -> DataFrame:
    """Predict the pages each visitor will most likely view next from requests before ``cutoff``."""
    requests = parse_valid_requests(
        read_table(spark, data_dir, "access_log"),
        "visitor",
        "request_time",
        *PAGE_COLUMNS,
    )
    past_requests = requests.filter(
        (F.col("request_time") < cutoff) & (F.col("teacher") != "")
    )
    return recommend_pages(
        materialize(count_by(past_requests, "visitor", *PAGE_COLUMNS), "history").rows,
        limit,
    )


def recommend_pages(history: DataFrame, limit: int) -> DataFrame:
    """Return each visitor's top ``limit`` unseen pages from ``n`` requests per visitor and page."""
    rankings = materialize(_rank_pages(history), "rankings")
    seen = history.join(rankings.for_join(), PAGE_COLUMNS)
    candidates = _find_top_unseen_ranks(seen, limit).join(
        rankings.for_join(), ["ranking", "place"]
    )
    affinity = F.when(F.col("ranking") == _ALL_PAGES, 0).otherwise(F.col("requests"))
    score = affinity * F.col("subject_share") + _PRIOR_REQUESTS * F.col("overall_share")
    # A visitor has few candidates per subject, so the aggregation and top-N can share one shuffle.
    scored = candidates.select(
        "visitor", *PAGE_COLUMNS, score.alias("score")
    ).repartition("visitor")
    scored = scored.groupBy("visitor", *PAGE_COLUMNS).agg(F.max("score").alias("score"))
    return top_n(scored, ["visitor"], [F.desc("score"), *PAGE_COLUMNS], limit).drop(
        "score"
    )


def _rank_pages(history: DataFrame) -> DataFrame:
    """Rank pages by unique visitors, per subject and globally. ``place`` is the zero-based rank."""
    visitor_counts = materialize(count_by(history, *PAGE_COLUMNS), "audiences").rows
    exploded = visitor_counts.withColumn(
        "ranking", F.explode(F.array("subject", F.lit(_ALL_PAGES)))
    )
    ranked = with_row_number(exploded, ["ranking", F.desc("n"), *PAGE_COLUMNS])
    stats = ranked.groupBy("ranking").agg(
        F.min("place").alias("head"), F.sum("n").alias("total")
    )
    return ranked.join(
        materialize(stats, "ranking-heads").for_join(), "ranking"
    ).select(
        *PAGE_COLUMNS,
        "ranking",
        (F.col("place") - F.col("head")).alias("place"),
        (F.col("n") / F.col("total")).alias("subject_share"),
        (F.col("n") / grand_total(visitor_counts)).alias("overall_share"),
    )


def _find_top_unseen_ranks(seen: DataFrame, limit: int) -> DataFrame:
    """Return at least the top ``limit`` unseen ranks for each visitor and ranking.

    These are nearly always in the head of the ranking, where the seen ranks fit in a small array.
    The few visitors who exhaust the head fall back to the top k + ``limit``, for k pages seen.
    """
    profiles = seen.groupBy("visitor", "ranking").agg(
        F.sum("n").alias("requests"),
        F.count("*").alias("pages"),
        F.expr(
            f"collect_list(int(place)) FILTER (WHERE place < {_RANKING_HEAD_SIZE}) AS head"
        ),
    )
    max_rank = f"least(size(head) + {limit}, {_RANKING_HEAD_SIZE}) - 1"
    unseen = F.expr(f"slice(array_except(sequence(0, {max_rank}), head), 1, {limit})")
    profiles = materialize(profiles.withColumn("head", unseen), "tastes").rows
    columns = ("visitor", "ranking", "requests")
    unseen_head = profiles.selectExpr(*columns, "explode(head) AS place")
    head_exhausted = profiles.filter(F.size("head") < limit)
    if head_exhausted.isEmpty():
        return unseen_head
    tail = head_exhausted.selectExpr(
        *columns,
        f"explode(sequence({_RANKING_HEAD_SIZE}, pages + {limit} - 1)) AS place",
    )
    unseen_tail = tail.join(seen.hint("merge"), ["visitor", "ranking", "place"], "anti")
    return unseen_head.unionByName(unseen_tail)
