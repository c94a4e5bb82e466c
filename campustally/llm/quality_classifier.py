"""Quality scoring from document statistics, using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) turn a Gaussian kernel into a linear model of fixed
size. Its normal equations are sums over documents, so each partition computes a partial sum and the
fit uses every labelled row, regardless of dataset size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.llm.statistics import (
    FEATURE_COLUMNS,
    compute_labelled_statistics,
    measure,
)
from campustally.llm.tasks import Columns, add_columns, map_partitions, store
from campustally.llm.texts import text_bytes
from campustally.sources.sizes import shuffle_partitions

_CALIBRATION_STEPS = 1000
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on scaled statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Ratio features are long-tailed; arcsinh stops one outlier from dominating every distance.
        angles = np.arcsinh((statistics - self.centre) / self.scale) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * math.sqrt(2 / self.size)


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for mean-centred labels, and a monotonic score-to-probability curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    knots: np.ndarray
    chances: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``threshold``, else 0).

        Only the text is read. Null and empty texts are scored like any other, with statistics of 0.
        """

        def predict_probabilities(texts: pa.Array) -> Columns:
            feature_matrix = self.features(
                np.column_stack(measure(FEATURE_COLUMNS, texts))
            )
            return [
                np.interp(
                    self.mean_label + feature_matrix @ self.weights,
                    self.knots,
                    self.chances,
                )
            ]

        scored_docs = add_columns(
            docs, predict_probabilities, "score double", text_bytes()
        )
        return scored_docs.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    num_frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit on all ``docs`` whose ``label_col`` in ``labels`` is 0 or 1, joined on ``doc_id``.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Null labels are
    skipped and multiple labels for one id are averaged. If all labels are equal, every score is
    that label. With no labels every score is 1, so a filter drops nothing for lack of evidence.
    """
    with store(
        compute_labelled_statistics(docs, labels, label_col), "labelled"
    ) as labelled:
        examples = labelled.rows.select(*FEATURE_COLUMNS, "label")
        summary = examples.agg(
            F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURE_COLUMNS)),
            F.array(*(F.zeroifnull(F.stddev_pop(name)) for name in FEATURE_COLUMNS)),
            F.coalesce(F.avg("label"), F.lit(1.0)),
        )
        means, stddevs, mean_label = map(np.array, summary.first())
        normal_samples = np.random.default_rng(seed).normal(
            size=(len(FEATURE_COLUMNS), num_frequencies)
        )
        features = FourierFeatures(
            means, np.where(stddevs > 1e-9, stddevs, 1.0), normal_samples / bandwidth
        )
        equations = _build_normal_equations(examples, features, mean_label)
        inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(features.size))
        weights = inverse @ equations[:, -1]
        bins = _bin_leave_one_out_scores(
            examples, features, mean_label, weights, inverse
        )
    return QualityModel(
        features, weights, float(mean_label), *fit_isotonic_curve(bins or [(0, 1, 1)])
    )


def fit_isotonic_curve(
    bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ``(score, count, sum of labels)`` bins.

    Returns each pool's mean score and mean label, both increasing, as interpolation points.
    """
    pools: list[np.ndarray] = []
    for score, count, positives in sorted(bins):
        pool = np.array([score * count, count, positives], float)
        while pools and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    scores, counts, positives = np.array(pools).T
    return scores / counts, np.clip(positives / counts, 0, 1)


def _transform_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        table = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(table), _ROWS_PER_BATCH):
            chunk = table[start : start + _ROWS_PER_BATCH]
            yield features(chunk[:, :-1]), chunk[:, -1]


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Tree-aggregate ``[Z'Z | Z'y]``: per partition, per partition group, then on the driver."""
    shape = features.size, features.size + 1

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for feature_matrix, labels in _transform_batches(batches, features):
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, labels - mean_label]
            )
        if total.any():
            yield [[total.tobytes()]]

    def sum_matrices(buffers: Iterator[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield [
            [
                sum_matrices(
                    value.as_py() for batch in batches for value in batch[0]
                ).tobytes()
            ]
        ]

    num_groups = math.isqrt(shuffle_partitions(examples.sparkSession))
    partial_sums = map_partitions(
        examples, aggregate_partition, "sums binary"
    ).repartition(num_groups)
    return sum_matrices(
        row.sums
        for row in map_partitions(
            partial_sums, merge_partial_sums, "sums binary"
        ).collect()
    )


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    mean_label: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Bin examples by leave-one-out score and return each bin's score, count and sum of labels.

    For ridge regression that score has a closed form, so calibration needs no holdout set.
    """

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for feature_matrix, labels in _transform_batches(batches, features):
            leverage = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
            scores = labels - (labels - mean_label - feature_matrix @ weights) / (
                1 - leverage
            )
            yield np.rint(
                np.clip(scores, -1, 2) * _CALIBRATION_STEPS
            ) / _CALIBRATION_STEPS, labels

    bins = map_partitions(
        examples, score_leave_one_out, "score double, label double"
    ).groupBy("score")
    return [tuple(row) for row in bins.agg(F.count("*"), F.sum("label")).collect()]
