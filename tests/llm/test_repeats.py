"""Test byte- and word-level passage deduplication against brute-force references."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campustally.llm import corpus, corpus_sql
from campustally.llm.deep_shallow import sort_suffixes
from campustally.llm.suffix_array_dedup import remove_repeated_bytes
from campustally.llm.suffix_tree_dedup import iter_deep_nodes, remove_repeated_words
from campustally.sources.tables import table_path
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_in_corpus_order,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_repeat_masks(sequences, window_size, within_document):
    """Yield a mask per sequence marking the symbols covered by a previously seen window."""
    seen = set()
    for symbols in sequences:
        mask, seen_in_doc = [False] * len(symbols), set()
        for start in range(len(symbols) - window_size + 1):
            window = symbols[start : start + window_size]
            if window in seen or (within_document and window in seen_in_doc):
                mask[start : start + window_size] = [True] * window_size
            seen_in_doc.add(window)
        seen |= seen_in_doc
        yield mask


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_repeat, run in groupby(range(len(mask)), mask.__getitem__)
        if is_repeat
    )
    return [(run[0], run[-1] + 1) for run in runs]


def drop_covered_symbols(symbols, mask):
    return [symbol for symbol, is_repeat in zip(symbols, mask) if not is_repeat]


def make_overlapping_rows():
    rng = random.Random(2)
    original = prose(rng, 150)
    passage = prose(rng, 25)
    texts = [
        apply_random_edits(rng, original, num_edits)
        for num_edits in (0, 0, 1, 3, 9, 30)
    ]
    texts += [f"{prose(rng, 15)} {passage} {prose(rng, 15)}" for _ in range(60)]
    texts += ["".join(rng.choices(["x ", "y "], [9, 1], k=300)) for _ in range(5)]
    texts += [
        "z" * 100,
        "q" * 101,
        f"{passage}!{passage}",
        "é" * 60 + "à",
        "é" * 60 + "è",
    ]
    return [*make_edge_case_rows(), *zip(rng.sample(range(10, 500), len(texts)), texts)]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32), st.integers(8, 60), st.sampled_from([0.5, 0.05, 0.005]))
def test_deep_shallow_sort_matches_builtin_sort(seed, depth, density):
    rng = np.random.default_rng(seed)
    data = (rng.choice([1, 128, 255], 900) * (rng.random(900) < density)).astype(
        np.uint8
    )
    suffixes = rng.permutation(800)
    sizes = np.array([1, 2, 30, 167, 600])
    order, tied = sort_suffixes(data, suffixes, sizes, depth)
    buckets = (np.split(values, sizes.cumsum()) for values in (suffixes, order, tied))
    for input_bucket, sorted_bucket, ties in zip(*buckets):
        keys = [data[start : start + depth].tobytes() for start in sorted_bucket]
        assert sorted(sorted_bucket) == sorted(input_bucket) and keys == sorted(keys)
        assert list(ties) == [
            key == prev_key for key, prev_key in zip(keys, [None, *keys])
        ]


def test_deep_nodes_group_identical_suffixes():
    symbols = (np.random.default_rng(3).random((500, 9)) < 0.1).astype(np.int32)
    nodes = [
        sorted(node)
        for leaves, counts in iter_deep_nodes(symbols, symbols[:, 0])
        for node in np.split(leaves, counts.cumsum())[:-1]
    ]
    distinct_rows = np.unique(symbols, axis=0)
    expected = [
        list(np.flatnonzero((symbols == row).all(axis=1))) for row in distinct_rows
    ]
    assert sorted(nodes) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "bucket"), [(100, 100_000), (37, 40)], ids=["default", "crowded"]
)
def test_removes_repeated_bytes(spark, without_broadcasts, size, bucket):
    docs = documents(spark, make_overlapping_rows())
    distinct_rows = list(dict.fromkeys(collect_in_corpus_order(docs)))
    contents = [(text or "").encode() for _, text in distinct_rows]
    masks = dict(
        zip(distinct_rows, reference_repeat_masks(contents, size, within_document=True))
    )
    result = remove_repeated_bytes(
        docs.selectExpr("*", "text AS before"), size, bucket
    ).collect()
    assert len(result) == docs.count()
    for row in result:
        mask = masks[row.doc_id, row.before]
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask)
        assert row.kept == bytes(
            drop_covered_symbols((row.before or "").encode(), mask)
        )
        assert row.text == row.before if not any(mask) else "�" not in row.text
        assert row["id"] == row["_found"] == row["a.b"] == "extra"


@pytest.mark.parametrize(
    ("size", "subtree"), [(13, 100_000), (5, 3)], ids=["default", "crowded"]
)
def test_removes_word_spans_seen_in_earlier_documents(
    spark, without_broadcasts, size, subtree
):
    docs = documents(spark, make_overlapping_rows())
    distinct_rows = list(dict.fromkeys(collect_in_corpus_order(docs)))
    sequences = [tuple(split_words(text)) for _, text in distinct_rows]
    masks = dict(
        zip(
            distinct_rows,
            reference_repeat_masks(sequences, size, within_document=False),
        )
    )
    result = remove_repeated_words(
        docs.selectExpr("*", "text AS before"), size, subtree
    ).collect()
    assert len(result) == docs.count()
    for row in result:
        mask = masks[row.doc_id, row.before]
        expected_words = drop_covered_symbols(split_words(row.before), mask)
        assert row.n_words == len(mask)
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask)
        assert (
            row.kept.decode() == " ".join(expected_words)
            and split_words(row.text) == expected_words
        )
        assert any(mask) or row.text == row.before


def test_partial_utf8_character_is_dropped_from_text(spark):
    docs = documents(spark, [(1, "0123456789é"), (2, "<0123456789è>")])
    row = remove_repeated_bytes(docs, min_bytes=8).filter("doc_id = 2").first()
    assert (row.text, row.kept) == ("<>", b"<\xa8>")


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_is_unchanged(spark, operator, rows):
    result = operator(documents(spark, rows)).select("doc_id", "text", "removed")
    assert_same_rows(result, [(*row, []) for row in rows])


def test_repeated_bytes_report_matches_reference(spark, small_dir):
    table = pq.read_table(table_path(small_dir, "documents")).sort_by("doc_id")
    contents = [text.encode() for text in table["text"].to_pylist()]
    masks = reference_repeat_masks(contents, 100, within_document=True)
    expected = []
    for doc_id, content, mask in zip(table["doc_id"].to_pylist(), contents, masks):
        digest = hashlib.sha256(bytes(drop_covered_symbols(content, mask))).hexdigest()
        expected.append(
            (doc_id, len(content), sum(mask), len(mask_to_spans(mask)), digest)
        )
    assert_same_rows(corpus.repeated_bytes(spark, small_dir), expected)


def test_repeated_words_report_matches_sql(spark, small_dir):
    report = corpus.repeated_words(spark, small_dir)
    assert_matches_sql(report, corpus_sql.REPEATED_WORDS, small_dir)
