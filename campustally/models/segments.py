"""Visitor segmentation by the distribution of requested subjects."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.vectors import collect_sparse_vector
from campustally.operators.ordering import with_row_number
from campustally.operators.ranking import count_by
from campustally.records.access_log import parse_valid_requests
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 6,
    attempts: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each visitor's request count ``n`` and ``segment``, using k-means on subject shares.

    K-means can converge to a poor local optimum, so the lowest-cost of ``attempts`` runs is used.
    """
    requests = parse_valid_requests(
        read_table(spark, data_dir, "access_log"), "visitor", "subject"
    )
    profiles = materialize(build_subject_profiles(requests), "profiles").rows
    segments = profiles.select("features").distinct().limit(segments).count()
    if segments < 2:
        return profiles.select("visitor", "n", F.lit(0).alias("segment"))
    # One init step per segment yields enough distinct centroids even with few distinct profiles.
    k_means = KMeans(k=segments, initSteps=segments, maxIter=50, tol=2e-3)
    models = (
        k_means.setSeed(seed + attempt).fit(profiles) for attempt in range(attempts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).selectExpr(
        "visitor", "n", "prediction AS segment"
    )


def build_subject_profiles(requests: DataFrame) -> DataFrame:
    """Return each visitor's request count ``n`` and a ``features`` vector of shares per subject."""
    counts = materialize(
        count_by(requests, "visitor", "subject"), "subject-counts"
    ).rows
    ranked = with_row_number(count_by(counts, "subject"), [F.desc("n"), "subject"])
    subjects = materialize(
        ranked.selectExpr("subject", "place - 1 AS dimension"), "subjects"
    )
    count_vector = collect_sparse_vector("dimension", "n", subjects.count)
    indexed = counts.join(subjects.for_join(), "subject").repartition("visitor")
    visitors = indexed.groupBy("visitor").agg(
        F.sum("n").alias("n"), count_vector.alias("mix")
    )
    return (
        Normalizer(p=1.0, inputCol="mix", outputCol="features")
        .transform(visitors)
        .drop("mix")
    )
