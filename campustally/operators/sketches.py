"""Approximate aggregations using samples and mergeable sketches, when exact ones cost too much."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**15 registers give a standard error near 0.6%, so 5% is over eight standard errors away.
_HLL_PRECISION = 15
_SKETCH_MERGE_PARTITIONS = 64


def sampled_counts(
    df: DataFrame, key_col: str, fraction: float, seed: int
) -> DataFrame:
    """Count rows per ``key_col`` in a Bernoulli sample with probability ``fraction``."""
    return (
        df.sample(fraction=fraction, seed=seed)
        .groupBy(key_col)
        .agg(F.count("*").alias("sampled"))
    )


def estimate_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct count to within a few percent."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION))


def estimate_rolling_distinct(
    df: DataFrame, key_col: str, date_col: str, item_col: str, window_days: int
) -> DataFrame:
    """Estimate distinct items over the trailing ``window_days`` for each key and date in ``df``.

    Sketches are built once per day and replicated to later days instead of the raw rows.
    """
    daily = df.groupBy(key_col, date_col).agg(
        F.hll_sketch_agg(item_col, _HLL_PRECISION).alias("sketch")
    )
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    merged = exploded.groupBy(key_col, F.date_add(date_col, "age").alias(date_col)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        F.min("age").alias("newest"),
    )
    return merged.filter("newest = 0").drop("newest")


def find_frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Return items that make up at least ``min_share`` of the rows, with a count ``estimate``.

    Items below half that threshold are never returned, and the estimation error is less than half
    the threshold. Only fixed-size sketches are shuffled, and they are merged in two stages so that
    no single task has to read them all.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.00001 and 1, not {min_share}")
    # A sketch of m items overestimates by at most 3.5 / m of the rows and never underestimates.
    max_tracked = math.ceil(8 / min_share)
    num_candidates = math.ceil(2 / min_share)
    salted = df.filter(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"),
        (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"),
    )
    partial_sketches = salted.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates}))", "n"
    )
    frequent_items = candidates.filter(
        F.col("count") >= F.col("n") * min_share * (1 - 1e-9)
    )
    return frequent_items.select(
        F.col("item").alias(item_col), F.col("count").alias("estimate")
    )
