"""Range joins between points and closed integer ranges, such as IP addresses and IP rules.

Spark plans a plain ``BETWEEN`` join as a nested loop join. This module indexes each range by the
buckets it overlaps, which allows a hash join on the bucket key. Bucket sizes adapt to range
widths: much wider ranges get their own coarser level, so the index has only a few rows per range
even if one of them spans all 64 bits.

Ranges have the ``bigint`` columns ``start_num`` and ``end_num``. Reversed bounds match nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.functions.columns import quoted
from campustally.sources.sizes import fits_broadcast, row_bytes

# Buckets at level b have width 2**b. The level is packed into the low bits of the bucket key,
# which determines the minimum level.
MIN_LEVEL = 6
MAX_LEVEL = 62
# Target about 2**6 of the narrower ranges per bucket, and at most 2**14 non-overlapping ranges.
_TARGET_BUCKET_LOAD = 6
_MAX_BUCKET_LOAD = 14
_MAX_BUCKETS_PER_RANGE = 8
_NUM_SALTS = 32


def choose_levels(counts_by_width: Mapping[int, int]) -> dict[int, int]:
    """Map each log2 width ``w`` to a level, given the number of ranges about ``2**w`` wide.

    Each level is sized for the narrower unassigned ranges. Wider ranges are included as long as
    the average number of buckets per range stays small; the rest move to the next level.
    """
    levels, widths = {}, sorted(counts_by_width)
    while widths:
        cum_counts = list(accumulate(counts_by_width[width] for width in widths))
        quartile = next(
            w for w, count in zip(widths, cum_counts) if 4 * count >= cum_counts[-1]
        )
        level = min(
            quartile + _TARGET_BUCKET_LOAD, widths[0] + _MAX_BUCKET_LOAD, MAX_LEVEL
        )
        cum_sizes = accumulate(
            counts_by_width[w] * _max_buckets_spanned(w, level) for w in widths
        )
        within_limit = [
            size <= _MAX_BUCKETS_PER_RANGE * n for size, n in zip(cum_sizes, cum_counts)
        ]
        max_width = max(w for w, fits in zip(widths, within_limit) if fits)
        levels.update({width: level for width in widths if width <= max_width})
        widths = [width for width in widths if width > max_width]
    return levels


def _max_buckets_spanned(width: int, level: int) -> int:
    return (1 << max(width - level, 0)) + 1


def bucket_sql(value_sql: str, level: int | str) -> str:
    """Return a SQL expression for the bucket key of ``value_sql`` at ``level``."""
    return (
        f"(shiftleft(shiftright(bigint({value_sql}), {level}), {MIN_LEVEL}) | {level})"
    )


@dataclass(frozen=True)
class RangeIndex:
    """Ranges with their bucket ``level``, and an upper bound on the index size in bytes."""

    ranges: DataFrame
    levels: tuple[int, ...]
    size: int

    @classmethod
    def of(cls, ranges: DataFrame) -> RangeIndex:
        """Build an index, choosing levels from range width statistics. Runs one small Spark job."""
        ranges = ranges.filter("start_num <= end_num")
        width_sql = "int(ceil(log2(cast(end_num AS DECIMAL(20)) - start_num + 1)))"
        by_width = ranges.groupBy(F.expr(width_sql)).agg(
            F.count("*"), F.sum(row_bytes(ranges.schema))
        )
        # Safe to collect: at most 65 rows, one per power of two.
        stats = by_width.collect()
        levels = choose_levels({w: count for w, count, _ in stats})
        size_bytes = sum(
            nbytes * _max_buckets_spanned(w, levels[w]) for w, _, nbytes in stats
        )
        level = F.expr(
            f"array{tuple(levels.get(w, MAX_LEVEL) for w in range(65))}[{width_sql}]"
        )
        used_levels = tuple(sorted(set(levels.values()))) or (MAX_LEVEL,)
        return cls(ranges.withColumn("level", level), used_levels, size_bytes)

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.ranges.sparkSession, self.size)

    def filed(self) -> DataFrame:
        """Explode each range into one row per ``bucket`` it overlaps."""
        bucket_ids_sql = (
            "sequence(shiftright(start_num, level), shiftright(end_num, level))"
        )
        return (
            self.ranges.withColumn("bucket", F.explode(F.expr(bucket_ids_sql)))
            .withColumn(
                "bucket", F.expr(bucket_sql("shiftleft(bucket, level)", "level"))
            )
            .drop("level")
        )

    def buckets_sql(self, value_sql: str) -> str:
        """Return a SQL array of the bucket keys to probe for ``value_sql``, one per level."""
        return (
            f"array({', '.join(bucket_sql(value_sql, level) for level in self.levels)})"
        )

    def matches(self, points: DataFrame, point_col: str) -> DataFrame:
        """Inner join each row of ``points`` to every range containing its ``point_col``."""
        probes = points.withColumn(
            "_probe", F.explode(F.expr(self.buckets_sql(quoted(point_col))))
        )
        return self.probe(probes, point_col, "inner", "_range").select(
            *points.columns, "_range.*"
        )

    def probe(
        self, probes: DataFrame, point_col: str, how: str, output_col: str
    ) -> DataFrame:
        """Join rows to matching ranges in their ``_probe`` bucket, as the struct ``output_col``."""
        range_cols = [name for name in self.ranges.columns if name != "level"]
        bucketed = self.filed().toDF(
            *[f"_range_{name}" for name in range_cols], "_bucket"
        )
        condition = f"_probe = _bucket AND {quoted(point_col)} BETWEEN _range_start_num AND _range_end_num"
        if self.is_small:
            joined = probes.join(F.broadcast(bucketed), F.expr(condition), how)
        else:
            # Salt by input partition and replicate the index to avoid skew from hot keys.
            salted = probes.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
            replicated = bucketed.selectExpr(
                "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _copy"
            )
            joined = salted.join(
                replicated.hint("merge"), F.expr(f"_salt = _copy AND {condition}"), how
            )
        range_struct = F.struct(
            *[F.col(f"_range_{name}").alias(name) for name in range_cols]
        )
        input_cols = [name for name in probes.columns if name != "_probe"]
        return joined.select(*input_cols, range_struct.alias(output_col))


def range_join(points: DataFrame, point_col: str, ranges: DataFrame) -> DataFrame:
    """Inner join each row of ``points`` to every range containing its ``point_col``."""
    return RangeIndex.of(ranges).matches(points, point_col)
