"""Overlap detection, merging and gap detection for closed integer ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campustally.operators.ordering import with_row_number
from campustally.operators.range_pieces import (
    cell_sql,
    split_into_disjoint_ranges,
    explode_to_cells,
)
from campustally.operators.ranges import range_join

_MAX_LONG = 2**63 - 1


def find_overlapping_ranges(ranges: DataFrame, key_col: str) -> DataFrame:
    """Return one row per overlapping pair, with ``overlap_start`` and ``overlap_end``.

    The ``first`` and ``second`` structs are the ranges with the lower and higher ``key_col``,
    which must be unique. Two ranges overlap when one starts inside the other, so this joins start
    points to ranges and scales with the number of overlaps rather than all possible pairs.
    """
    ranges = ranges.filter("start_num <= end_num")
    range_struct = F.struct(*ranges.columns)
    starts = ranges.select(
        F.col("start_num").alias("overlap_start"), range_struct.alias("later")
    )
    pairs = range_join(starts, "overlap_start", ranges).withColumn(
        "earlier", range_struct
    )
    earlier, later = F.col("earlier"), F.col("later")
    in_key_order = earlier[key_col] < later[key_col]
    return pairs.filter((earlier.start_num < later.start_num) | in_key_order).select(
        F.when(in_key_order, earlier).otherwise(later).alias("first"),
        F.when(in_key_order, later).otherwise(earlier).alias("second"),
        "overlap_start",
        F.least(earlier.end_num, later.end_num).alias("overlap_end"),
    )


def find_ranges_starting_inside(ranges: DataFrame, key_col: str) -> DataFrame:
    """Return ranges that start inside another range, with that range as the ``outer`` struct.

    Every overlapping range appears as a row or as ``outer``, with at most one row per range. By
    contrast, listing all pairs would turn 1,000 duplicates into about 500,000 rows. For equal
    starts, the range with the lower integer ``key_col`` counts as outer. If several ranges
    qualify, ``outer`` is the one with the highest end.
    """
    window = Window.partitionBy("_cell").orderBy("start_num", key_col)
    sort_key = F.struct(
        "end_num", F.bitwise_not(key_col), F.struct(*ranges.columns).alias("range")
    )
    preceding_max = F.max(sort_key).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_outer = explode_to_cells(ranges).withColumn("outer", preceding_max["range"])
    is_start_cell = f"_cell = {cell_sql('start_num')}"
    return with_outer.filter(f"{is_start_cell} AND `outer`.end_num >= start_num").drop(
        "_cell"
    )


def flatten_ranges(ranges: DataFrame, priority_col: str, label_col: str) -> DataFrame:
    """Return the minimal set of disjoint ranges that preserves each point's label.

    Where ranges overlap, the lowest ``priority_col`` value takes precedence.
    """
    return _merge_adjacent_ranges(
        split_into_disjoint_ranges(ranges, priority_col, [label_col]).withColumn(
            "sign", F.lit(1)
        ),
        [label_col],
    )


def find_range_gaps(ranges: DataFrame, lower_bound: int, upper_bound: int) -> DataFrame:
    """Return the maximal uncovered intervals between ``lower_bound`` and ``upper_bound``."""
    clipped = ranges.select(
        F.greatest("start_num", F.lit(lower_bound)).alias("start_num"),
        F.least("end_num", F.lit(upper_bound)).alias("end_num"),
    )
    covered = split_into_disjoint_ranges(clipped, "start_num", []).withColumn(
        "sign", F.lit(-1)
    )
    full_range = ranges.sparkSession.sql(f"SELECT {lower_bound}L, {upper_bound}L, 1")
    return _merge_adjacent_ranges(covered.union(full_range), [])


def _merge_adjacent_ranges(segments: DataFrame, label_cols: list[str]) -> DataFrame:
    """Merge adjacent disjoint segments with ``sign`` 1, subtracting those with ``sign`` -1.

    Each segment emits opposite deltas at its two boundaries. Deltas cancel where segments with
    equal labels are adjacent, and the rest alternate between the start and end of a merged range.
    """
    # The boundary after the maximum bigint overflows to null.
    deltas_sql = "stack(2, start_num, sign, try_add(end_num, 1), -sign) AS (edge, step)"
    by_boundary = segments.selectExpr("*", deltas_sql).groupBy("edge", *label_cols)
    boundaries = by_boundary.agg(F.sum("step").alias("step")).filter("step <> 0")
    numbered = with_row_number(boundaries, [F.asc_nulls_last("edge"), "step"])
    merged = numbered.groupBy(F.expr("(place - 1) div 2"), *label_cols).agg(
        F.min("edge").alias("start_num"),
        F.expr(f"max(IF(step < 0, coalesce(edge - 1, {_MAX_LONG}), NULL)) AS end_num"),
    )
    return merged.select("start_num", "end_num", *label_cols)
