"""Behaviour-based crawler detection.

Some crawlers declare themselves in their user agent. A logistic regression is trained on the
request rate and page diversity of those clients, so it also detects crawlers that spoof a browser.
The user agent is only the training label, never a feature.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.times import period_number
from campustally.operators.ranking import count_by
from campustally.plans.provinces import read_hits, with_province
from campustally.sources.scratch import materialize

CRAWLER_USER_AGENT_PATTERN = r"(?i)bot\b|crawl|spider"

_HITS_FOR_FULL_WEIGHT = 100
_FEATURES = (
    "ln(n)",
    "ln(peak_per_minute)",
    "ln(per_active_minute)",
    "page_spread",
    "cookie_share",
    "referrer_share",
)


def compute_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features per IP address from its ``n`` deduplicated, timestamped hits."""
    optional_columns = ("subject", "teacher", "visitor", "from_subject", "user_agent")
    hits = read_hits(spark, data_dir, "request_time", optional=optional_columns).select(
        "line_id",
        "ip_num",
        period_number(F.col("request_time"), timedelta(minutes=1)).alias("minute"),
        F.xxhash64("subject", "teacher").alias("page"),
        F.col("visitor").isNotNull().alias("cookie"),
        F.col("from_subject").isNotNull().alias("referrer"),
        F.col("user_agent").rlike(CRAWLER_USER_AGENT_PATTERN).alias("declared"),
    )
    distinct_hits = materialize(hits.distinct(), "client-hits").rows
    flags = ("cookie", "referrer", "declared")
    by_minute = distinct_hits.groupBy("ip_num", "minute").agg(
        F.count("*").alias("n"), *[F.count_if(flag).alias(flag) for flag in flags]
    )
    request_stats = by_minute.groupBy("ip_num").agg(
        F.sum("n").alias("n"),
        F.max("n").alias("peak_per_minute"),
        F.avg("n").alias("per_active_minute"),
        (F.sum("cookie") / F.sum("n")).alias("cookie_share"),
        (F.sum("referrer") / F.sum("n")).alias("referrer_share"),
        (2 * F.sum("declared") > F.sum("n")).alias("declared"),
    )
    page_counts = distinct_hits.groupBy("ip_num").agg(
        F.count_distinct("page").alias("pages")
    )
    features = request_stats.join(page_counts, "ip_num")
    return features.withColumn("page_spread", F.col("pages") / F.col("n")).drop("pages")


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP address's features, a ``score`` from 0 to 1 and an ``is_crawler`` flag."""
    clients = materialize(compute_client_features(spark, data_dir), "clients").rows
    scored = clients.withColumn("score", _fit_crawler_score(clients))
    return scored.withColumn("is_crawler", F.col("declared") | (F.col("score") > 0.5))


def _fit_crawler_score(clients: DataFrame) -> Column:
    """Fit a classifier with declared crawlers as positives and return its scoring expression."""
    declared = F.col("declared")
    # Down-weight crawlers with few hits, as their request rate is not informative.
    sample_weight = F.least("n", F.lit(_HITS_FOR_FULL_WEIGHT))
    pos_weight, neg_count = clients.agg(
        F.sum(F.when(declared, sample_weight)), F.count_if(~declared)
    ).first()
    if not pos_weight or not neg_count:
        return declared.cast("double")
    features = [F.expr(feature) for feature in _FEATURES]
    training_data = clients.select(
        array_to_vector(F.array(*features)).alias("features"),
        declared.cast("double").alias("label"),
        # Crawlers are rare, so balance the class weights.
        F.when(declared, sample_weight * (neg_count / pos_weight))
        .otherwise(1.0)
        .alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-3).fit(
        training_data
    )
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def province_crawler_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human and crawler hits per province, to show how much crawlers inflate its traffic.

    The two sum to ``province_count``. An address with no timestamped hits is treated as human.
    """
    predictions = crawler_detection(spark, data_dir).select("ip_num", "is_crawler")
    hits = count_by(read_hits(spark, data_dir), "ip_num")
    clients = with_province(hits.join(predictions, "ip_num", "left"), data_dir)
    return clients.groupBy("province").agg(
        F.expr("sum(IF(is_crawler, 0, n)) AS human_hits"),
        F.expr("sum(IF(is_crawler, n, 0)) AS crawler_hits"),
        F.count_if("is_crawler").alias("crawlers"),
    )
