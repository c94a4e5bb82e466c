"""Split overlapping ranges into disjoint segments.

Ranges are partitioned into fixed cells and sorted, then a sweep-line pass tracks the active ranges
in a heap. An equivalent self-join would take quadratic time on deeply nested ranges.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame

from campustally.functions.columns import quoted

# Cells are the 256 IPv4 /8 blocks. Out-of-range values are assigned to the first or last cell.
_CELL_BITS = 24
_LAST_CELL = 255
_PIECES_PER_BATCH = 10_000


def cell_sql(value_sql: str) -> str:
    """Return a SQL expression for the index of the cell containing ``value_sql``."""
    return f"greatest(0, least(shiftright({value_sql}, {_CELL_BITS}), {_LAST_CELL}))"


def explode_to_cells(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``_cell`` it overlaps."""
    cells_sql = (
        f"explode(sequence({cell_sql('start_num')}, {cell_sql('end_num')})) AS _cell"
    )
    return ranges.filter("start_num <= end_num").selectExpr("*", cells_sql)


def split_into_disjoint_ranges(
    ranges: DataFrame, priority_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Return disjoint segments, labelled by the covering range with the lowest priority value.

    ``priority_col`` must be numeric and non-null. n ranges produce at most 2n segments, plus one
    per cell.
    """
    cell_start = f"IF(_cell > 0, shiftleft(_cell, {_CELL_BITS}), NULL)"
    cell_end = f"IF(_cell < {_LAST_CELL}, shiftleft(_cell + 1, {_CELL_BITS}) - 1, NULL)"
    num_partitions = min(
        ranges.sparkSession.sparkContext.defaultParallelism, _LAST_CELL + 1
    )
    clipped = (
        explode_to_cells(ranges)
        .repartition(num_partitions, "_cell")
        .selectExpr(
            f"greatest(start_num, {cell_start}) AS start_num",
            f"least(end_num, {cell_end}) AS end_num",
            f"{quoted(priority_col)} AS _priority",
            *map(quoted, label_cols),
        )
        .sortWithinPartitions("start_num", "_priority")
    )
    return clipped.mapInArrow(_make_sweep_function(), clipped.schema).drop("_priority")


def _make_sweep_function() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the sweep-line function for ``mapInArrow``.

    Nested functions are serialized by value, so executors do not need this package installed.
    """

    def sweep(ranges: Iterator[tuple]) -> Iterator[tuple]:
        active_ranges, position = [], None
        sentinel = (math.inf, math.inf, math.inf)
        for index, (start, end, priority, *labels) in enumerate(
            chain(ranges, [sentinel])
        ):
            while active_ranges and position < start:
                top_priority, _, top_end, top_labels = active_ranges[0]
                if top_end < position:
                    heapq.heappop(active_ranges)
                else:
                    segment_end = min(top_end, start - 1)
                    yield position, segment_end, top_priority, *top_labels
                    position = segment_end + 1
            position = start
            # Skip ranges that are fully shadowed by the top of the heap, such as duplicates.
            if (
                not active_ranges
                or priority < active_ranges[0][0]
                or end > active_ranges[0][2]
            ):
                heapq.heappush(active_ranges, (priority, index, end, labels))

    def sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        rows = (
            row
            for batch in chain([first_batch], batches)
            for row in zip(*batch.to_pydict().values())
        )
        for segments in batched(sweep(rows), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*segments)), schema=first_batch.schema)

    return sweep_batches
