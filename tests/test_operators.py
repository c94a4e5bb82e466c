"""Test ranking, ordering, lookups and sessionization against plain Python reference results."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from campustally.operators.joins import dictionary_lookup
from campustally.operators.ordering import with_row_number, with_running_total
from campustally.operators.ranking import top_n_by_count
from campustally.operators.sessions import events_to_spans, merge_spans
from campustally.sources.tables import create_dataframe
from tests.comparing import assert_same_rows

GAP = timedelta(minutes=30)


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_n_breaks_ties_and_keeps_small_and_null_groups(spark, limit):
    large_group = [("big", item, item // 10) for item in range(5000)]
    rows = [*large_group, ("small", 1, 7), (None, 1, 7)]
    counts_df = create_dataframe(
        spark, rows, "team string, item int, n int"
    ).repartition(3)
    top_rows = sorted(large_group, key=lambda row: (-row[2], row[1]))[:limit]
    expected = [("big", rank, item, n) for rank, (_, item, n) in enumerate(top_rows, 1)]
    top_df = top_n_by_count(counts_df, ["team"], "item", limit)
    assert_same_rows(top_df, [*expected, ("small", 1, 1, 7), (None, 1, 1, 7)])


def test_row_numbers_and_running_totals_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [(key, rng.choice([1, 1, 1, rng.randrange(50)])) for key in range(2000)]
    df = create_dataframe(spark, rows, "key int, n bigint")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    numbered_rows = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]
    running_totals = list(accumulate(n for _, n in sorted_rows))
    assert_same_rows(with_row_number(df, [F.desc("n"), "key"]), numbered_rows)
    assert_same_rows(
        with_running_total(df, [F.desc("n"), "key"], "n"),
        [
            (*row, total, running_totals[-1])
            for row, total in zip(numbered_rows, running_totals)
        ],
    )


@pytest.mark.parametrize("form", ["small mapping", "large mapping", "table"])
def test_dictionary_lookup_labels_every_row_once(spark, form):
    lookup = {
        "small mapping": {"a": "first"},
        "large mapping": {"a": "first"} | {str(i): "number" for i in range(100)},
        "table": create_dataframe(
            spark, [("a", "second"), ("a", "first")], "k string, v string"
        ),
    }[form]
    df = create_dataframe(spark, [("a",), ("a",), ("A",), (None,)], "code string")
    assert_same_rows(
        dictionary_lookup(df, "code", lookup, "other"),
        [("a", "first"), ("a", "first"), ("A", "other"), (None, "other")],
    )


def test_merging_partial_sessions_matches_full_sessionization(spark):
    rng = random.Random(2)
    gaps = [0, 1, 900, 1799, 1800, 1801, 5000]
    seconds_by_key = {
        key: list(accumulate(rng.choices(gaps, k=200), initial=-9000)) for key in "ab"
    }
    expected = []
    for key, times in seconds_by_key.items():
        timestamps = [datetime(1970, 1, 1) + timedelta(seconds=time) for time in times]
        starts = [
            i for i, time in enumerate(times) if i == 0 or time - times[i - 1] > 1800
        ]
        for start, end in zip(starts, [*starts[1:], len(times)]):
            expected.append((key, timestamps[start], timestamps[end - 1], end - start))

    rows = [
        (key, time, rng.random() < 0.5)
        for key, times in seconds_by_key.items()
        for time in times
    ]
    events_df = create_dataframe(spark, rows, "key string, second bigint, late boolean")
    spans_df = events_to_spans(
        events_df.withColumn("time", F.timestamp_seconds("second")), "time"
    )
    assert_same_rows(merge_spans(spans_df, "key", GAP), expected)
    early_df, late_df = (
        merge_spans(spans_df.filter(predicate), "key", GAP)
        for predicate in ("NOT late", "late")
    )
    assert_same_rows(merge_spans(early_df.union(late_df), "key", GAP), expected)
