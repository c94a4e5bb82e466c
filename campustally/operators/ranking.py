"""Grouped counts, totals and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campustally.operators.joins import join_null_safe

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based ``rank``.

    Ties beyond the limit are dropped. The limit is also applied per partition before the shuffle,
    so a skewed group is never sent in full to one task. Spark does this itself for small limits.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    other_cols = [name for name in df.columns if name not in (*group_cols, "rank")]
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = _rank_and_limit(with_partition_id, [*group_cols, "_task"], order_by, limit)
    return _rank_and_limit(df, group_cols, order_by, limit).select(
        *group_cols, "rank", *other_cols
    )


def _rank_and_limit(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def top_n_by_count(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` items per group by ``n``, breaking ties by ascending item."""
    return top_n(counts, group_cols, [F.desc("n"), item_col], limit)


def grand_total(counts: DataFrame) -> Column:
    """Return the sum of ``counts.n`` as a scalar subquery."""
    return counts.select(F.sum("n")).scalar()


def with_group_total(
    df: DataFrame, counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``total``, the sum of ``counts.n`` over each row's group.

    Uses an aggregation and a join because a window would shuffle each whole group to one task.
    """
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    return join_null_safe(df, totals, group_cols)
