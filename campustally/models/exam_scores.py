"""Exam score prediction from historical results.

The model is additive: a linear term in log study hours, plus subject, teacher and student effects.
Effects are shrunk towards zero, so small samples have little influence and an unseen student or
teacher has no effect. They are fitted by backfitting: each in turn is set to the mean residual of
the other terms. Effects are stored as tables because the number of students is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.fields import finite_or_null
from campustally.models import DEFAULT_CUTOFF
from campustally.plans.scores import IS_GRADED
from campustally.sources.scratch import Materialized, materialize
from campustally.sources.tables import read_table

# Regularisation strength per factor, as a pseudo-count of results with zero residual.
_SHRINKAGE = {"subject": 20.0, "teacher": 5.0, "student_id": 1.0}
_COLD_START_SCORE = 50.0


@dataclass(frozen=True)
class ScoreModel:
    mean_score: float
    mean_effort: float
    slope: float
    effects: Mapping[str, Materialized]

    @classmethod
    def fit(cls, graded: DataFrame, iterations: int = 2) -> ScoreModel:
        log_hours = _log_hours()
        stats = graded.agg(
            F.avg("score"), F.avg(log_hours), F.regr_slope("score", log_hours)
        ).first()
        mean_score = _COLD_START_SCORE if stats[0] is None else stats[0]
        effects: dict[str, Materialized] = {}
        model = cls(mean_score, stats[1] or 0.0, stats[2] or 0.0, effects)
        for _ in range(iterations):
            for factor, shrinkage in _SHRINKAGE.items():
                if factor in effects:
                    effects.pop(factor).discard()
                effect = F.sum(F.col("score") - F.col("predicted")) / (
                    F.count("*") + shrinkage
                )
                by_factor = (
                    model._unbounded(graded).groupBy(factor).agg(effect.alias("effect"))
                )
                effects[factor] = materialize(by_factor, "effects")
        return model

    def predict(self, results: DataFrame) -> DataFrame:
        """Add a ``predicted`` column clipped to [0, 100]. The ``score`` column is not used."""
        clipped = F.greatest(F.lit(0.0), F.least("predicted", F.lit(100.0)))
        return self._unbounded(results).withColumn("predicted", clipped)

    def _unbounded(self, results: DataFrame) -> DataFrame:
        hours_effect = F.coalesce(
            self.slope * (_log_hours() - self.mean_effort), F.lit(0.0)
        )
        results = results.withColumn("predicted", hours_effect + self.mean_score)
        for factor, effects in self.effects.items():
            results = (
                results.join(effects.for_join(), factor, "left")
                .withColumn("predicted", F.col("predicted") + F.zeroifnull("effect"))
                .drop("effect")
            )
        return results


def _log_hours() -> Column:
    hours = finite_or_null(F.col("study_hours"))
    return F.when(hours >= 0, F.log1p(hours))


def exam_score_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on graded results before ``cutoff`` and predict scores for results at or after it."""
    results = read_table(spark, data_dir, "course_scores")
    model = ScoreModel.fit(results.filter(F.col("taken_at") < cutoff).filter(IS_GRADED))
    holdout = results.filter(F.col("taken_at") >= cutoff)
    return model.predict(holdout).select("score_id", "score", "predicted")
