"""Spectral initialisation of per-file topic mixtures for expectation maximisation (EM).

With random initialisation, EM tends to split one topic in two and miss another. The leading
singular vectors of the count matrix place each topic's files along a separate direction. They are
computed by subspace iteration, and each direction's anchor file is found by successive projection
(Gillis and Vavasis, "Fast and robust recursive algorithms for separable NMF", 2014).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.functions.vectors import array_sums
from campustally.sources.scratch import Materialized, materialize

_OVERSAMPLING = 6
_POWER_ITERATIONS = 4
# Truncate where a singular value is below these fractions of the previous one and of the largest.
_SPECTRAL_GAP_RATIO = 0.5
_WEAK_SIGNAL_THRESHOLD = 0.2


def initialise_topic_mixtures(
    counts: DataFrame, topics: int, seed: int
) -> tuple[Materialized, int]:
    """Return the initial ``mix`` per ``file_name`` and the topic count, at most ``topics``."""
    embeddings, singular_values = _compute_top_components(
        _normalise_counts(counts), topics + _OVERSAMPLING, seed
    )
    padded = np.append(singular_values, 0)[: topics + 1]
    gap_indices = [
        i
        for i in range(2, len(padded))
        if padded[i]
        < min(_SPECTRAL_GAP_RATIO * padded[i - 1], _WEAK_SIGNAL_THRESHOLD * padded[0])
    ]
    num_topics = min(gap_indices, default=len(padded) - 1)
    embeddings = materialize(
        embeddings.withColumn("place", F.slice("place", 1, num_topics)), "places"
    ).rows

    anchors = np.empty((0, num_topics))
    for _ in range(num_topics):
        residual = _multiply_by_matrix(
            np.eye(num_topics) - np.linalg.pinv(anchors) @ anchors
        )
        squared_norm = F.aggregate(residual, F.lit(0.0), lambda acc, x: acc + x * x)
        farthest = embeddings.orderBy(
            squared_norm.cast("float").desc(), "file_name"
        ).first()
        anchors = np.vstack([anchors, farthest.place])
    weights = embeddings.withColumn(
        "place", _multiply_by_matrix(np.linalg.inv(anchors))
    ).selectExpr(
        "file_name", "transform(place, x -> pow(greatest(x, 0), 2) + 1e-9) AS mix"
    )
    mixture = F.expr(
        "transform(mix, x -> x / aggregate(mix, 0D, (total, y) -> total + y))"
    )
    return materialize(weights.withColumn("mix", mixture), "mixes"), num_topics


def _normalise_counts(counts: DataFrame) -> DataFrame:
    """Normalise counts so that long files, frequent terms and very rare terms do not dominate."""
    file_totals, term_totals = (
        materialize(counts.groupBy(key).agg(F.sum("n").alias(f"{key}_n")), "totals")
        for key in ("file_name", "term")
    )
    (mean_term_count,) = term_totals.rows.agg(F.avg("term_n")).first()
    joined = counts.join(file_totals.for_join(), "file_name").join(
        term_totals.for_join(), "term"
    )
    weight = F.col("n") / F.sqrt(
        F.col("file_name_n") * (F.col("term_n") + mean_term_count)
    )
    return materialize(
        joined.select("file_name", "term", weight.alias("weight")), "weights"
    ).rows


def _compute_top_components(
    weights: DataFrame, rank: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return file embeddings (``place``) and up to ``rank`` singular values, largest first."""
    random_projection = f"weight * xxhash64(file_name, {seed}, {{i}}) / {2**63}D"
    terms = weights.groupBy("term").agg(
        array_sums(rank, random_projection).alias("place")
    )
    for _ in range(_POWER_ITERATIONS):
        weighted_sum = array_sums(rank, "weight * place[{i}]").alias("place")
        with materialize(terms, "places") as by_term:
            files = (
                weights.join(by_term.for_join(), "term")
                .groupBy("file_name")
                .agg(weighted_sum)
            )
            files = materialize(files, "places")
        by_axis = files.rows.selectExpr(
            "place", "posexplode(place) AS (axis, x)"
        ).groupBy("axis")
        gram_rows = sorted(by_axis.agg(array_sums(rank, "x * place[{i}]")).collect())
        eigenvalues, eigenvectors = np.linalg.eigh([row for _, row in gram_rows])
        nonzero = np.flatnonzero(eigenvalues > 1e-12 * eigenvalues[-1])[::-1]
        singular_values = np.sqrt(eigenvalues[nonzero])
        orthonormal = _multiply_by_matrix(eigenvectors[:, nonzero] / singular_values)
        terms = (
            weights.join(files.for_join(), "file_name")
            .groupBy("term")
            .agg(weighted_sum)
        )
        terms = terms.withColumn("place", orthonormal)
        rank = len(nonzero)
    return files.rows.withColumn("place", orthonormal), singular_values


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Return an expression that multiplies the ``place`` array column by ``matrix``."""
    columns = ", ".join(
        f"array({', '.join(f'{x}D' for x in column)})" for column in matrix.T
    )
    dot_product = (
        "aggregate(zip_with(place, c, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )
    return F.expr(f"transform(array({columns}), c -> {dot_product})")
