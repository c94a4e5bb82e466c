"""Tests for ProbMinHash and near-duplicate clustering against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from campustally.llm import corpus, near_duplicates
from campustally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from campustally.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from campustally.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_text_batch,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    split_words,
)


def count_shingles(text, size=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def reference_similarity(a, b):
    if a.keys().isdisjoint(b):
        return 0
    weights = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        count
        / sum(
            other_count * max(u / x, v / y) for (u, v), other_count in weights.items()
        )
        for (x, y), count in weights.items()
        if x and y
    )


def reference_duplicate_classes(rows, threshold=0.8):
    shingles, labels = [count_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and reference_similarity(shingles[a], shingles[b]) > threshold - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        members[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, min(members[label], default=None))
        for (doc_id, _), label in zip(rows, labels)
    ]


def make_near_duplicate_rows():
    """Build edited copies, a chain of edits, texts sharing a passage, and pairs at the threshold."""
    rng = random.Random(4)
    original = prose(rng, 90)
    passage = prose(rng, 50)
    chain = [prose(rng, 80)]
    texts = [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(70)]
    texts += [f"{prose(rng, rng.randint(1, 25))} {passage}" for _ in range(50)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    repeated_text = prose(rng, 60)
    texts += [
        *chain,
        repeated_text,
        f"{repeated_text} {repeated_text}",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    return [
        *make_edge_case_rows(300),
        *zip(rng.sample(range(10, 900), len(texts)), texts),
    ]


def test_signatures_estimate_weighted_similarity():
    texts = ["a " * 30 + "b c d", "a b c d", "a a a b e", "f"]
    shingles = compute_weighted_shingles(make_text_batch(texts), 1)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            count_shingles(texts[a], 1), count_shingles(texts[b], 1)
        )
        pair = shingles.of_texts(a, a + 1), shingles.of_texts(b, b + 1)
        assert probability_jaccard(*pair) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(0, 50)) for _ in range(300)]
    batched = compute_signatures(
        compute_weighted_shingles(make_text_batch(texts), 5), 32
    )
    unbatched = [
        compute_signatures(compute_weighted_shingles(make_text_batch([text]), 5), 32)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(0.6, bands=40, band_size=2)]
)
def test_clusters_match_all_pairs_reference(spark, without_broadcasts, similarity):
    rows = make_near_duplicate_rows()
    clusters_df = find_near_duplicate_classes(documents(spark, rows), similarity)
    assert_same_rows(
        clusters_df, reference_duplicate_classes(rows, similarity.threshold)
    )


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, rows := make_near_duplicate_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    cluster_ids = {cluster_id for _, cluster_id in reference_duplicate_classes(rows)}
    assert {row.doc_id for row in deduped_df.collect()} == cluster_ids
    deduped_rows = [(index, row.text) for index, row in enumerate(deduped_df.collect())]
    assert all(
        index == cluster_id
        for index, cluster_id in reference_duplicate_classes(deduped_rows)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    original = prose(rng, 150)
    passage = prose(rng, 60)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)]
    texts += [f"{passage} {prose(rng, 30)}" for _ in range(1500)]
    clusters_df = find_near_duplicate_classes(documents(spark, enumerate(texts)))
    assert_same_rows(clusters_df, [(n, n if n >= 1500 else 0) for n in range(3000)])
    assert sum(pair_counts) < 15 * len(texts)


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicate_classes(documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_data(spark, small_dir):
    table = pq.read_table(table_path(small_dir, "documents"))
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert_same_rows(
        corpus.near_duplicates(spark, small_dir), reference_duplicate_classes(rows)
    )
