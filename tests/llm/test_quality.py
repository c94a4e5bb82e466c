"""Test text statistics against reference counts and both learned filters on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campustally.llm import corpus, corpus_sql
from campustally.llm.decision_lists import Condition, Rule, learn_rules
from campustally.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from campustally.llm.quality_rules import apply_quality_rules, fit_quality_rules
from campustally.llm.statistics import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    is_held_out,
    with_statistics,
)
from campustally.sources.tables import create_dataframe, table_path
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import documents, junk, make_edge_case_rows, prose, split_words


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_labelled_corpus(spark, num_docs=400):
    """Return documents (every fourth low quality) and labels for the first half, plus edge cases."""
    rng = random.Random(7)
    generators = [prose if index % 4 else junk for index in range(num_docs)]
    rows = [
        (n, generate(rng, rng.randint(30, 200)))
        for n, generate in enumerate(generators, 100)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows[: num_docs // 2]]
    label_rows += [(None, 0), (101, None), (102, 1), (10**6, 0)]
    return documents(spark, rows + make_edge_case_rows()), make_labels_df(
        spark, label_rows
    )


def make_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, quality int").withColumn(
        "label", F.lit("extra")
    )


def test_counts_match_reference(spark):
    rows = make_edge_case_rows() + [
        (20, "a b c d e a b c d e f"),
        (21, "a b c"),
        (22, "d e a b c"),
        (23, "x\n x\nx\n\n\n \n \nx\r\n<#é>"),
        (24, "longer-than-eight-1 " * 5 + "longer-than-eight-2"),
    ]
    stats = with_statistics(documents(spark, rows))
    assert_same_rows(
        stats.select("doc_id", *COUNT_COLUMNS),
        [(i, *reference_quality_counts(t)) for i, t in rows],
    )
    assert np.isfinite(collect_rows(stats.select(*FEATURE_COLUMNS))).all()


def test_distinct_word_share_is_independent_of_length(spark):
    rng = random.Random(21)
    stats = with_statistics(
        documents(spark, [(n, prose(rng, n)) for n in (500, 50_000)])
    )
    (short_share,), (long_share,) = collect_rows(stats.select("distinct_word_share"))
    assert short_share == pytest.approx(long_share, abs=0.05)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 5000)))(
        points
    )
    squared_distances = ((np.arcsinh(points)[:, None] - np.arcsinh(points)) ** 2).sum(
        axis=2
    )
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 2), atol=0.05)


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(3, 2, 2), (0, 1, 0), (1, 1, 1), (2, 3, 1)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_distributed_fit_matches_local_ridge_regression(spark):
    docs, labels = make_labelled_corpus(spark)
    model = fit_quality_model(docs.repartition(7), labels)
    training_stats = with_statistics(docs).filter("doc_id BETWEEN 100 AND 299")
    examples = np.array(
        collect_rows(
            training_stats.select(*FEATURE_COLUMNS, F.expr("int(doc_id % 4 > 0)"))
        )
    )
    features = model.features(examples[:, :-1])
    target = examples[:, -1] - examples[:, -1].mean()
    expected = np.linalg.solve(
        features.T @ features + np.eye(features.shape[1]), features.T @ target
    )
    assert np.allclose(model.weights, expected)

    scored = model.score(docs)
    assert (
        scored.filter("score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7)").count()
        == 415
    )
    held_out = scored.filter("doc_id BETWEEN 300 AND 499")
    assert held_out.filter("predicted <> int(doc_id % 4 > 0)").count() < 4


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1.0), ([(2, 0), (4, 0)], 0.0), ([(9, 1)], 1.0)]
)
def test_insufficient_labels_yield_constant_score_and_no_rules(spark, marks, score):
    docs = documents(spark, make_edge_case_rows())
    labels = make_labels_df(spark, marks)
    assert_same_rows(
        fit_quality_model(docs, labels).score(docs).select("score"), [(score,)] * 15
    )
    assert fit_quality_rules(docs, labels) == []


def test_empty_input_returns_no_predictions(spark):
    docs = documents(spark, [])
    labels = make_labels_df(spark, [(1, 1)])
    assert fit_quality_model(docs, labels).score(docs).isEmpty()
    assert apply_quality_rules(docs, fit_quality_rules(docs, labels)).isEmpty()


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(9)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.9) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03), 5, 0.75)
    assert len(rules) <= 3 and "noise" not in " ".join(map(str, rules))
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_learned_rules_reject_unseen_low_quality_documents(spark, without_broadcasts):
    docs, labels = make_labelled_corpus(spark, 800)
    verdicts = apply_quality_rules(
        docs, fit_quality_rules(docs, labels, max_examples=300)
    )
    assert (
        verdicts.filter(
            "doc_id BETWEEN 500 AND 899 AND kept <> (doc_id % 4 > 0)"
        ).count()
        < 8
    )
    assert (
        verdicts.filter("base_failed AND NOT kept AND coalesce(text, '') = ''").count()
        == 3
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbol_share", ">", threshold),)) for threshold in (0.9, 0.1)
    ]
    docs = documents(spark, enumerate(["##", "#a", "aa"]))
    verdicts = apply_quality_rules(docs, rules, min_words=1)
    expected = [
        ("symbol_share > 0.9", False),
        ("symbol_share > 0.1", False),
        (None, True),
    ]
    assert_same_rows(verdicts.select("rejected_by", "kept"), expected)


@pytest.mark.parametrize(
    ("report", "verdict"),
    [(corpus.quality_scores, "predicted"), (corpus.quality_verdicts, "kept")],
)
def test_per_class_recall_on_held_out_labels(spark, medium_dir, report, verdict):
    labels = spark.read.parquet(table_path(medium_dir, "labels")).filter(is_held_out())
    joined = report(spark, medium_dir).join(labels, "doc_id")
    recall_df = joined.groupBy("quality").agg(
        F.expr(f"avg(int(int({verdict}) = quality))")
    )
    recall_by_class = dict(collect_rows(recall_df))
    assert recall_by_class[1] > 0.93 and recall_by_class[0] > 0.7


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(table_path(small_dir, "documents"))
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = spark.read.parquet(table_path(small_dir, "labels")).withColumn(
        "quality", flipped
    )
    labels.write.parquet(table_path(tmp_path, "labels"))
    baseline = collect_rows(corpus.quality_scores(spark, small_dir))
    assert_same_rows(corpus.quality_scores(spark, str(tmp_path)), baseline)


def test_report_counts_match_sql(spark, small_dir):
    counts = corpus.quality_verdicts(spark, small_dir).drop("kept", "rejected_by")
    assert_matches_sql(counts, corpus_sql.BASIC_COUNTS, small_dir)
