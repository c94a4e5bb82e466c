"""Topic modelling of the text corpus by probabilistic latent semantic analysis (Hofmann, 1999).

The model is a table with one row per term, so it scales to any number of files and terms. Each
expectation maximisation iteration joins it to the counts, estimates the topic mixture of every
*bag* of words, and sums the expected counts per term and topic. A bag is a whole file or, for a
file with many terms, one hash bucket of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.vectors import array_sums
from campustally.models.topic_start import initialise_topic_mixtures
from campustally.operators.ranking import count_by, top_n, with_group_total
from campustally.records.formats import explode_words
from campustally.sources.folders import Folder, ManagedFolder
from campustally.sources.scratch import Materialized, materialize
from campustally.sources.tables import read_table

_PUNCTUATION = ".,;:!?\"'()[]"
# Terms that appear in more than this fraction of files are treated as stop words.
_MAX_DOCUMENT_FREQUENCY = 0.5
_TERMS_PER_BAG = 512
_MIXTURE_ITERATIONS = 10
# Fraction of a term's mean count added to every topic, so that the term can still change topic.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: the topic ``mix`` per ``file_name`` and the topic ``counts`` per ``term``."""

    files: DataFrame
    terms: DataFrame

    @classmethod
    def fit(
        cls, lines: DataFrame, topics: int, tolerance: float, seed: int
    ) -> TopicModel:
        """Fit ``topics`` topics, or fewer if the corpus clearly contains fewer.

        A term is a lowercased word stripped of surrounding punctuation. The fit has converged when
        an iteration improves the log likelihood by less than ``tolerance`` per word.
        """
        if topics < 1 or tolerance <= 0:
            raise ValueError("the number of topics and the tolerance must be positive")
        counts = _count_informative_terms(lines)
        if counts.isEmpty():
            empty_bags = counts.selectExpr(
                "file_name", "n AS words", "array(1D) AS mix"
            )
            empty_terms = counts.selectExpr("term", "array(1D) AS counts")
            return cls(_compute_file_mixtures(lines, empty_bags, 1), empty_terms)
        initial_mixtures, num_topics = initialise_topic_mixtures(counts, topics, seed)
        by_term = counts.join(initial_mixtures.for_join(), "file_name").groupBy("term")
        terms = materialize(
            by_term.agg(array_sums(num_topics, "n * mix[{i}]").alias("counts")),
            "topics",
        )
        prev_log_likelihood = -np.inf
        while True:
            with _run_e_step(counts, terms, num_topics) as bags:
                terms = terms.replaced_by(_sum_expected_counts(bags.rows, num_topics))
                (log_likelihood,) = bags.rows.selectExpr(
                    "sum(log_likelihood) / sum(words)"
                ).first()
                if log_likelihood - prev_log_likelihood < tolerance:
                    files = materialize(
                        _compute_file_mixtures(lines, bags.rows, num_topics), "mixes"
                    )
                    return cls(files.rows, terms.rows)
                prev_log_likelihood = log_likelihood

    @classmethod
    def kept_in(
        cls, spark: SparkSession, folder: str, fit: Callable[[], TopicModel]
    ) -> TopicModel:
        """Load the model from ``folder``, first calling ``fit`` and saving it if none exists."""
        model_dir = Folder(spark, folder)
        if "current" not in model_dir.names():
            model = fit()
            version_dir = ManagedFolder(spark, folder, "fit")
            model.files.write.parquet(f"{version_dir.path}/files")
            model.terms.write.parquet(f"{version_dir.path}/terms")
            model_dir.publish_text("current", version_dir.name)
        path = f"{folder}/{model_dir.read_text('current')}"
        return cls(
            spark.read.parquet(f"{path}/files"), spark.read.parquet(f"{path}/terms")
        )


def file_topics(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    topics: int = 12,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return each file's ``main_topic`` and its ``mix`` of up to ``topics`` topics, summing to 1.

    A file with no informative terms gets a uniform mixture and a null main topic. The model is
    loaded from ``model_folder``, or fitted and saved there. Fitting is deterministic given the
    data and options.
    """
    files = _load_or_fit_model(
        spark, data_dir, model_folder, topics, tolerance, seed
    ).files
    main_topic = "IF(words > 0, int(array_position(mix, array_max(mix)) - 1), NULL) AS main_topic"
    return files.selectExpr("file_name", main_topic, "mix")


def topic_terms(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    topics: int = 12,
    tolerance: float = 0.02,
    seed: int = 0,
    limit: int = 10,
) -> DataFrame:
    """Return the highest-weighted terms of each topic in ``file_topics``, to help label it.

    Pass the same ``model_folder`` to both jobs to fit the model only once.
    """
    terms = _load_or_fit_model(
        spark, data_dir, model_folder, topics, tolerance, seed
    ).terms
    counts = terms.selectExpr("term", "posexplode(counts) AS (topic, n)")
    top_terms = top_n(counts, ["topic"], [F.round("n", 6).desc(), "term"], limit)
    with_totals = with_group_total(top_terms, counts, ["topic"])
    return with_totals.selectExpr("topic", "rank", "term", "n / total AS weight")


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, folder: str | None, *options: float
) -> TopicModel:
    def fit() -> TopicModel:
        return TopicModel.fit(read_table(spark, data_dir, "text_lines"), *options)

    return TopicModel.kept_in(spark, folder, fit) if folder else fit()


def _count_informative_terms(lines: DataFrame) -> DataFrame:
    """Return ``file_name, bag, term, n``, excluding terms found in only one file or in most."""
    term = F.lower(F.btrim("word", F.lit(_PUNCTUATION))).alias("term")
    occurrences = explode_words(lines, "file_name")
    with materialize(count_by(occurrences, "file_name", term), "term-counts") as counts:
        num_bags = F.ceil(F.count("*") / _TERMS_PER_BAG).alias("bags")
        files = materialize(counts.rows.groupBy("file_name").agg(num_bags), "files")
        doc_freqs = count_by(counts.rows.filter("term <> ''"), "term")
        vocabulary = doc_freqs.filter(
            F.col("n").between(2, max(2, _MAX_DOCUMENT_FREQUENCY * files.count))
        )
        filtered_counts = (
            counts.rows.join(
                materialize(vocabulary, "terms").for_join(), "term", "semi"
            )
            .join(files.for_join(), "file_name")
            .selectExpr("file_name", "pmod(xxhash64(term), bags) AS bag", "term", "n")
        )
        return materialize(filtered_counts, "telling-counts").rows


def _run_e_step(
    counts: DataFrame, terms: Materialized, num_topics: int
) -> Materialized:
    """Estimate each bag's ``mix`` and the ``expected`` per-topic counts of its ``terms``."""
    totals = np.maximum(
        terms.rows.agg(array_sums(num_topics, "counts[{i}]")).first()[0], 1.0
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def infer_bag_topics(bag: pa.Table) -> pa.Table:
        n = bag["n"].to_numpy()
        topic_counts = (
            bag["counts"].combine_chunks().flatten().to_numpy().reshape(-1, num_topics)
        )
        term_probs = (
            topic_counts / totals
            + _SMOOTHING * topic_counts.sum(axis=1, keepdims=True) / totals.sum()
        )
        mixture = np.full(num_topics, 1 / num_topics)
        for _ in range(_MIXTURE_ITERATIONS):
            mixture *= n / (term_probs @ mixture) @ term_probs / n.sum()
        columns = {
            "file_name": bag["file_name"][:1],
            "words": [n.sum()],
            "log_likelihood": [n @ np.log(term_probs @ mixture)],
            "mix": [mixture],
            "terms": [bag["term"].to_pylist()],
            "expected": [
                (term_probs * mixture * (n / (term_probs @ mixture))[:, None]).ravel()
            ],
        }
        return pa.table(columns)

    schema = (
        "file_name string, words long, log_likelihood double, mix array<double>, "
        "terms array<string>, expected array<double>"
    )
    bags = counts.join(terms.for_join(), "term").groupBy("file_name", "bag")
    return materialize(bags.applyInArrow(infer_bag_topics, schema), "bags")


def _sum_expected_counts(bags: DataFrame, num_topics: int) -> DataFrame:
    entries = bags.selectExpr("expected", "posexplode(terms) AS (number, term)")
    counts = array_sums(num_topics, f"expected[number * {num_topics} + {{i}}]")
    return entries.groupBy("term").agg(counts.alias("counts"))


def _compute_file_mixtures(
    lines: DataFrame, bags: DataFrame, num_topics: int
) -> DataFrame:
    weighted_sum = array_sums(num_topics, "mix[{i}] * words")
    files = bags.groupBy("file_name").agg(
        F.sum("words").alias("words"), weighted_sum.alias("mix")
    )
    mixture = f"coalesce(transform(mix, n -> n / words), array_repeat(1D / {num_topics}, {num_topics})) AS mix"
    all_files = lines.select("file_name").distinct().join(files, "file_name", "left")
    return all_files.selectExpr("file_name", "zeroifnull(words) AS words", mixture)
