"""Test the range operators against brute-force reference implementations."""

from itertools import combinations, groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from campustally.operators.range_lookup import RangeLookup
from campustally.operators.range_sets import (
    flatten_ranges,
    find_overlapping_ranges,
    find_range_gaps,
    find_ranges_starting_inside,
)
from campustally.operators.ranges import RangeIndex, choose_levels, range_join
from campustally.sources.tables import create_dataframe
from tests.awkward import MAX_LONG, MIN_LONG
from tests.comparing import assert_same_rows

# Generate values near powers of two to exercise bucket and cell boundaries.
NUMBERS = st.builds(
    lambda sign, bits, offset: max(MIN_LONG, min(MAX_LONG, sign * 2**bits + offset)),
    st.sampled_from([1, 1, -1]),
    st.sampled_from([0, 3, 6, 7, 14, 15, 22, 24, 25, 32, 62, 63]),
    st.integers(-3, 3),
)
BOUNDS = st.lists(st.tuples(NUMBERS, NUMBERS), min_size=15, max_size=40)
EXTREMES = [
    (5, 5),
    (MIN_LONG, MIN_LONG),
    (MAX_LONG, MAX_LONG),
    (MIN_LONG, MAX_LONG),
    (0, 9),
]
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def make_ranges_df(spark, bounds):
    rows = [(i, start, end, label_of(i)) for i, (start, end) in enumerate(bounds)]
    return create_dataframe(
        spark, rows, "id bigint, start_num bigint, end_num bigint, label string"
    )


def make_points_df(spark, points):
    return create_dataframe(spark, [(point,) for point in points], "point bigint")


def label_of(range_id):
    return "ABC"[range_id % 3]


def boundary_points(bounds):
    candidates = {
        bound + offset for pair in bounds for bound in pair for offset in (-1, 0, 1)
    }
    return sorted(point for point in candidates if MIN_LONG <= point <= MAX_LONG)


def find_containing_ranges(bounds, point):
    return [i for i, (start, end) in enumerate(bounds) if start <= point <= end]


def first_label(bounds, point):
    return next(map(label_of, find_containing_ranges(bounds, point)), None)


@few_examples
@given(BOUNDS)
@example(EXTREMES)
def test_join_matches_each_containing_range_once(spark, bounds):
    points = boundary_points(bounds)
    joined_df = range_join(
        make_points_df(spark, [*points, None]), "point", make_ranges_df(spark, bounds)
    )
    expected = [
        (point, i) for point in points for i in find_containing_ranges(bounds, point)
    ]
    assert_same_rows(joined_df.select("point", "id"), expected)


@few_examples
@given(BOUNDS)
@example(EXTREMES)
def test_lookup_returns_first_match_in_dataframe_api_and_sql(spark, bounds):
    points = boundary_points(bounds) * 2
    expected = [(point, first_label(bounds, point)) for point in points] + [
        (None, None)
    ]
    points_df = make_points_df(spark, [*points, None])
    lookup = RangeLookup.of(make_ranges_df(spark, bounds), "id", ["label"])
    assert_same_rows(lookup.label(points_df, "point"), expected)
    lookup.register("first_label", "label")
    assert_same_rows(points_df.selectExpr("point", "first_label(point)"), expected)


@few_examples
@given(BOUNDS)
@example(EXTREMES)
def test_flatten_returns_maximal_contiguous_ranges(spark, bounds):
    runs = groupby(boundary_points(bounds), lambda point: first_label(bounds, point))
    runs = [(label, list(points)) for label, points in runs if label]
    expected = [(points[0], points[-1], label) for label, points in runs]
    assert_same_rows(
        flatten_ranges(make_ranges_df(spark, bounds), "id", "label"), expected
    )


@few_examples
@given(BOUNDS)
@example(EXTREMES * 2)
def test_each_overlap_is_reported_once(spark, bounds):
    pairs = combinations(enumerate(bounds), 2)
    intersections = [
        (i, j, max(a[0], b[0]), min(a[1], b[1])) for (i, a), (j, b) in pairs
    ]
    overlaps_df = find_overlapping_ranges(make_ranges_df(spark, bounds), "id")
    assert_same_rows(
        overlaps_df.select("first.id", "second.id", "overlap_start", "overlap_end"),
        [overlap for overlap in intersections if overlap[2] <= overlap[3]],
    )


def test_gaps_are_clipped_and_ignore_reversed_ranges(spark):
    ranges_df = make_ranges_df(
        spark, [(10, 19), (20, 29), (40, 40), (35, 32), (12, 13), (200, 300)]
    )
    assert_same_rows(find_range_gaps(ranges_df, 0, 99), [(0, 9), (30, 39), (41, 99)])


def test_lookup_can_drop_or_fail_on_unmatched_points(spark):
    lookup = RangeLookup.of(make_ranges_df(spark, [(10, 19)]), "id", ["label"])
    points_df = make_points_df(spark, [10, 30])
    assert_same_rows(lookup.label(points_df, "point", "drop"), [(10, "A")])
    assert_same_rows(
        lookup.label(points_df.filter("point = 10"), "point", "fail"), [(10, "A")]
    )
    with pytest.raises(PySparkException, match="no range holds 30"):
        lookup.label(points_df, "point", "fail").filter("label = 'A'").count()


def test_bucket_size_is_bounded_for_nested_and_duplicate_ranges(spark):
    nested_ranges = [(-i, i) for i in range(30_000)]
    lookup = RangeLookup.of(
        make_ranges_df(spark, nested_ranges + [(0, 0)] * 30_000), "id", ["label"]
    )
    labelled_df = lookup.label(make_points_df(spark, [0, -7, 29_999, 30_000]), "point")
    assert_same_rows(labelled_df, [(0, "A"), (-7, "B"), (29_999, "C"), (30_000, None)])
    assert (
        lookup.index.filed().groupBy("bucket").count().filter("count > 128").isEmpty()
    )


def test_index_and_bucket_sizes_are_bounded_with_one_huge_range(spark):
    narrow_ranges = [(start, start + 9) for start in range(0, 100_000, 10)]
    index_df = RangeIndex.of(
        make_ranges_df(spark, [*narrow_ranges, (MIN_LONG, MAX_LONG)])
    ).filed()
    assert index_df.count() < 2 * len(narrow_ranges)
    assert index_df.groupBy("bucket").count().filter("count > 128").isEmpty()


@given(st.dictionaries(st.integers(0, 64), st.integers(1, 10**9)))
@settings(deadline=None, derandomize=True, database=None)
def test_levels_keep_index_size_linear_in_range_count(ranges_by_width):
    levels = choose_levels(ranges_by_width)
    index_size = sum(
        n * (2 ** max(w - levels[w], 0) + 1) for w, n in ranges_by_width.items()
    )
    assert index_size <= 8 * sum(ranges_by_width.values())


def test_catch_all_range_does_not_cause_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bounds = [
        (0, 2**32 - 1),
        *((block << 24, (block << 24) + 9) for block in range(200)),
    ]
    ranges_df = make_ranges_df(spark, bounds)
    overlaps_df = find_ranges_starting_inside(ranges_df, ranges_df.columns[0])
    partition_sizes = (
        overlaps_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 200
        and max(n for _, n in partition_sizes) < 100
    )
