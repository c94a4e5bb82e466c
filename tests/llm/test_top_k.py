import math
import random

import pytest
from pyspark.sql import functions as F

from campustally.llm import corpus, corpus_sql
from campustally.llm.top_k import SCORE_LIMIT, quantize_vectors, top_k_by_inner_product
from campustally.sources.tables import create_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows


def vectors(spark, rows):
    df = create_dataframe(spark, rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "low"], F.lit("extra"))
    )


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = (
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        scored = [
            (-min(max(score, -SCORE_LIMIT), SCORE_LIMIT), vec_id)
            for score, vec_id in products
        ]
        ranked = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        )


@pytest.mark.parametrize(
    ("block", "bins"), [(4096, 2048), (8, 16)], ids=["default", "many passes"]
)
def test_top_k_matches_full_sort_with_many_ties(spark, block, bins):
    rng = random.Random(18)
    embeddings = [[rng.randint(-9, 9) for _ in range(4)] for _ in range(200)] + [
        [8, 8, 8, 8]
    ] * 100
    rows = [
        *zip(rng.sample(range(1000), 300), embeddings),
        (-1, [0] * 4),
        (-2, []),
        (-3, [1] * 6),
    ]
    queries = rows[:8] + rows[-5:]
    candidates = rows + rows[:20]
    input_dfs = vectors(spark, queries), vectors(spark, candidates)
    result = top_k_by_inner_product(*input_dfs, 7, block, bins)
    assert_same_rows(result, reference_top_k(queries, candidates, 7))


def test_large_components_do_not_lose_precision(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [-(2**62), 0]),
    ]
    df = vectors(spark, rows)
    assert_same_rows(top_k_by_inner_product(df, df, 3), reference_top_k(rows, rows, 3))


def test_ignores_nulls_and_returns_all_candidates_when_fewer_than_k(spark):
    df = vectors(
        spark, [(1, [2]), (1, [5]), (2, [-3]), (3, None), (4, [None]), (None, [1])]
    )
    expected = [(1, 1, 2, -6), (2, 1, 1, -6), (2, 2, 1, -15)]
    assert_same_rows(top_k_by_inner_product(df, df), expected)


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert top_k_by_inner_product(non_empty_df, empty_df).isEmpty()
    assert top_k_by_inner_product(empty_df, non_empty_df).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.0001], None, [None], [math.nan], [-math.inf], []]
    df = create_dataframe(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert_same_rows(quantize_vectors(df), [(0, [512, -1]), (5, [])])


def test_nearest_vectors_report_matches_sql(spark, small_dir):
    report = corpus.nearest_vectors(spark, small_dir)
    assert_matches_sql(report, corpus_sql.NEAREST_VECTORS, small_dir)
