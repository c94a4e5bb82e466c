"""Point-in-range lookups that return at most one match from possibly overlapping ranges.

Overlaps are resolved once by splitting the ranges into disjoint segments. The points, by far the
larger side of the join, then need only hash lookups, with no shuffle or deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.functions.columns import quoted, with_pushdown_barrier
from campustally.operators.range_pieces import split_into_disjoint_ranges
from campustally.operators.ranges import RangeIndex, bucket_sql
from campustally.sources.scratch import materialize

MISS_ACTIONS = ("keep", "drop", "fail")


@dataclass(frozen=True)
class RangeLookup:
    """A range lookup that is built once with ``of`` and reused across DataFrames or batches."""

    index: RangeIndex
    labels: tuple[str, ...]

    @classmethod
    def of(
        cls, ranges: DataFrame, priority_col: str, label_cols: Sequence[str]
    ) -> RangeLookup:
        """Build a lookup of ``label_cols``, resolving overlaps by the lowest ``priority_col``."""
        segments = materialize(
            split_into_disjoint_ranges(ranges, priority_col, label_cols), "range-pieces"
        )
        return cls(RangeIndex.of(segments.rows), tuple(label_cols))

    def label(
        self, points: DataFrame, point_col: str, on_miss: str = "keep"
    ) -> DataFrame:
        """Add the labels of the range containing ``point_col``, without duplicating rows.

        ``on_miss`` handles unmatched points: ``keep`` them with null labels, ``drop`` or ``fail``.
        """
        if on_miss not in MISS_ACTIONS:
            raise ValueError(f"on_miss must be one of {MISS_ACTIONS}, not {on_miss!r}")
        joined = points
        for level in self.index.levels:
            probes = joined.withColumn(
                "_probe", F.expr(bucket_sql(quoted(point_col), level))
            )
            joined = self.index.probe(probes, point_col, "left", f"_piece_{level}")

        def coalesce_levels(column: str) -> Column:
            return F.coalesce(
                *[f"_piece_{level}.{quoted(column)}" for level in self.index.levels]
            )

        if on_miss != "keep":
            error_message = F.format_string("no range holds %s", quoted(point_col))
            fallback = F.raise_error(error_message) if on_miss == "fail" else False
            joined = joined.filter(
                F.when(coalesce_levels("start_num").isNotNull(), True).otherwise(
                    fallback
                )
            )
        label_cols = [coalesce_levels(name).alias(name) for name in self.labels]
        labelled = joined.select(*map(quoted, points.columns), *label_cols)
        # Block predicate pushdown so later filters cannot drop unmatched rows before the check.
        return with_pushdown_barrier(labelled) if on_miss == "fail" else labelled

    def register(self, name: str, label_col: str) -> None:
        """Register the temporary SQL function ``name(number)``, planned as a hash join."""
        spark = self.index.ranges.sparkSession
        segment = F.struct("start_num", "end_num", F.col(label_col).alias("label"))
        # Segments are disjoint, so the bucket width bounds the size of each collected list.
        buckets = (
            self.index.filed()
            .groupBy("bucket")
            .agg(F.collect_list(segment).alias("pieces"))
        )
        join_hint = "broadcast" if self.index.is_small else "shuffle_hash"
        buckets.hint(join_hint).createOrReplaceTempView(f"{name}_buckets")
        segments_type = buckets.schema["pieces"].dataType
        # A correlated subquery with a non-equality predicate would become a nested loop join.
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_among"
            f"(pieces {segments_type.simpleString()}, number BIGINT) RETURN "
            "get(filter(pieces, p -> number >= p.start_num AND number <= p.end_num), 0).label"
        )
        lookups_sql = ", ".join(
            f"{name}_among((SELECT pieces FROM {name}_buckets "
            f"WHERE bucket = {bucket_sql('number', level)}), number)"
            for level in self.index.levels
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(number BIGINT) RETURN coalesce({lookups_sql})"
        )
