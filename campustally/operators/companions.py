"""Exact top-N item co-occurrence, ranked by the number of shared groups.

Counting the pairs in a group takes quadratic time, so the strategy depends on group size:

* Regular groups are counted pairwise, in blocks of bounded size distributed across all tasks.
* Giant groups, such as crawlers that visited every page, are never fully expanded into pairs,
  however many there are. Each item gets a sparse bitmask of its giant groups, and the bits common
  to two masks give the number of giant groups shared. Items with equal masks differ only in
  tie-break order, so only the first few per mask can reach a top N through giant groups alone, and
  only those representatives are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.operators.ordering import with_row_number
from campustally.operators.ranking import count_by, top_n
from campustally.sources.scratch import Materialized, materialize
from campustally.sources.sizes import shuffle_partitions

# A mask is stored as an array of its non-zero 64-bit words, each with its index.
_SHARED_BITS_SQL = """aggregate(
    map_values(map_zip_with(
        map_from_entries(mask), map_from_entries(other_mask), (word, a, b) -> bit_count(a & b)
    )),
    0, (total, bits) -> total + zeroifnull(bits)
)"""


def find_top_cooccurrences(
    members: DataFrame, limit: int, block_size: int = 256, giant_size: int = 1024
) -> DataFrame:
    """Return the top ``other`` items per ``item``, with ``rank`` and ``shared`` group count.

    ``members`` must contain distinct (``group``, ``item``) pairs, and is read more than once.
    Ties are broken by ascending ``other``. The two sizes affect performance only, never the result.
    """
    large = _find_large_groups(members, block_size)
    giant_rows = large.rows.filter(F.col("n") > giant_size).select("group")
    if not large.count or giant_rows.isEmpty():
        return _top_n_per_item(_shared_counts(members, large, block_size), limit)

    giant_groups = materialize(
        with_row_number(giant_rows, ["group"]), "giants"
    ).for_join()
    giant_members = members.join(giant_groups, "group")
    mask_words = giant_members.groupBy("item", F.expr("place div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    )
    mask = F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("mask")
    masks = materialize(mask_words.groupBy("item").agg(mask), "masks")
    regular_pairs = (
        _shared_counts(members.join(giant_groups, "group", "anti"), large, block_size)
        .join(masks.for_join(), "item", "left")
        .join(masks.for_join(masks.rows.toDF("other", "other_mask")), "other", "left")
        .selectExpr(
            "item", "other", f"shared + zeroifnull({_SHARED_BITS_SQL}) AS shared"
        )
    )
    giant_pairs = _find_giant_group_cooccurrences(
        giant_members.drop("place"), masks, limit, block_size
    )
    candidates = (
        _top_n_per_item(regular_pairs, limit).drop("rank").unionByName(giant_pairs)
    )
    return _top_n_per_item(
        candidates.groupBy("item", "other").agg(F.max("shared").alias("shared")), limit
    )


def _top_n_per_item(pair_counts: DataFrame, limit: int) -> DataFrame:
    return top_n(pair_counts, ["item"], [F.desc("shared"), "other"], limit)


def _find_large_groups(members: DataFrame, block_size: int) -> Materialized:
    return materialize(
        count_by(members, "group").filter(F.col("n") > block_size), "large-groups"
    )


def _find_giant_group_cooccurrences(
    members: DataFrame, masks: Materialized, limit: int, block_size: int
) -> DataFrame:
    """Return each item's top co-occurrences, counting only the giant groups in ``members``."""
    representatives = materialize(
        top_n(masks.rows, ["mask"], ["item"], limit + 1), "mask-firsts"
    )
    filtered = materialize(
        members.join(representatives.for_join(), "item", "semi"), "compared"
    ).rows
    pair_counts = _shared_counts(
        filtered, _find_large_groups(filtered, block_size), block_size
    )
    # A mask's first item plus that item's top matches cover the top N of all items with the mask.
    first_items = representatives.rows.filter("rank = 1").select("mask", "item")
    candidates = first_items.join(_top_n_per_item(pair_counts, limit), "item").select(
        "mask", "other", "shared"
    )
    bit_count = F.expr(
        "aggregate(mask.bits, 0, (total, bits) -> total + bit_count(bits))"
    )
    candidates = materialize(
        candidates.union(first_items.withColumn("shared", bit_count)), "offers"
    )
    return (
        masks.rows.join(candidates.for_join(), "mask")
        .filter("item <> other")
        .drop("mask")
    )


def _shared_counts(
    members: DataFrame, large: Materialized, block_size: int
) -> DataFrame:
    """Count ``shared`` groups per co-occurring (``item``, ``other``) pair, in both directions."""
    # Blocks are small but explode into many pairs, so AQE must not coalesce their partitions.
    num_partitions = shuffle_partitions(members.sparkSession)
    blocks = (
        members.join(large.for_join(), "group", "left")
        .withColumn("blocks", F.coalesce(F.ceil(F.col("n") / block_size), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        .repartition(num_partitions, "group", "block")
        .groupBy("group", "block", "blocks")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    pairs = blocks.selectExpr(
        "items", "posexplode(items) AS (earlier, high)"
    ).selectExpr("explode(slice(items, 1, earlier)) AS low", "high")
    if large.count:
        pairs = pairs.union(
            _generate_cross_block_pairs(blocks.filter("blocks > 1"), num_partitions)
        )
    counts = count_by(pairs, "low", "high")
    return counts.selectExpr(
        "stack(2, low, high, n, high, low, n) AS (item, other, shared)"
    )


def _generate_cross_block_pairs(blocks: DataFrame, num_partitions: int) -> DataFrame:
    block_pair_key = [
        "group",
        F.least("block", "partner"),
        F.greatest("block", "partner"),
    ]
    block_pairs = (
        blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .filter("partner <> block")
        .repartition(num_partitions, *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(F.collect_list("items").alias("both"))
    )
    return (
        block_pairs.selectExpr("explode(both[0]) AS a", "get(both, 1) AS others")
        .selectExpr("a", "explode(others) AS b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
    )
