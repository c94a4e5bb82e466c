"""Global row numbers and running totals without a single-partition window.

The input is range-partitioned, sorted within each partition and materialized so that the sampled
partition boundaries stay fixed. Each partition is then numbered independently and offset by the
totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campustally.sources.scratch import materialize
from campustally.sources.tables import create_dataframe


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str = "place"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` should have no ties."""
    with_offsets = _with_partition_offsets(df, order_by, F.lit(0))
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_row_offset")).alias(row_number_col)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_col: str,
    row_number_col: str = "place",
) -> DataFrame:
    """Add row numbers, plus the ``running_total`` and ``total`` of the integer ``weight_col``."""
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_partition_offsets(df, order_by, F.col(weight_col)).select(
        *df.columns,
        (F.col("_row") + F.col("_row_offset")).alias(row_number_col),
        (F.sum(F.zeroifnull(weight_col)).over(window) + F.col("_weight_offset")).alias(
            "running_total"
        ),
        F.col("_weight_total").alias("total"),
    )


def _with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_cols), "ordered").rows

    # Safe to collect: one row per shuffle partition, regardless of input size.
    stats = indexed.groupBy("_slice").agg(
        F.min("_row"), F.count("*"), F.zeroifnull(F.sum(weight))
    )
    offsets = []
    cumulative_rows = 0
    cumulative_weight = 0
    for partition_id, first_row_id, row_count, partition_weight in sorted(
        stats.collect()
    ):
        offsets.append(
            (partition_id, cumulative_rows + 1 - first_row_id, cumulative_weight)
        )
        cumulative_rows += row_count
        cumulative_weight += partition_weight
    schema = "_slice int, _row_offset bigint, _weight_offset bigint"
    joined = indexed.join(
        F.broadcast(create_dataframe(df.sparkSession, offsets, schema)), "_slice"
    )
    return joined.withColumn("_weight_total", F.lit(cumulative_weight).cast("long"))
