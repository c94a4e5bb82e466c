"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Identical texts are deduplicated into one *node*. Nodes whose signatures share a band fall into the
same bucket, but its pairs are never enumerated, since a bucket may hold a third of the corpus. Each
member is verified against the bucket's most central node instead, which resolves most buckets. The
members of unresolved buckets go through an exact prefix filter (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008), so no match found by LSH is lost because of bucket size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campustally.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from campustally.llm.tasks import Columns, map_slices, store, unique_column_name
from campustally.llm.texts import TextBatch, ordering_id, text_bytes
from campustally.operators.graphs import connected_components
from campustally.operators.ranking import count_by
from campustally.sources.scratch import Materialized

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the probability Jaccard index of their shingles is at least ``threshold``.

    LSH banding misses a pair of similarity ``s`` with probability
    ``(1 - s ** band_size) ** bands``: by default, 3 in a million at 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1]: {self}"
            )


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Words are compared exactly and whitespace is ignored. A text shorter than a shingle only matches
    texts with the same words, so null, empty and blank texts form one class. Duplicate rows are
    preserved in the result. A class whose ids are all null has a null ``class_id``.
    """
    classes = _assign_classes(docs, similarity)
    doc_digests = docs.select("doc_id", _text_digest().alias("digest"))
    return doc_digests.join(classes.hint("merge"), "digest").select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per class of ``find_near_duplicate_classes``."""
    join_key = unique_column_name(docs, "document")
    representatives = _assign_classes(docs, similarity).filter("is_first")
    keys_to_keep = representatives.select(F.struct("id", "digest").alias(join_key))
    keyed_docs = docs.withColumn(
        join_key, F.struct(ordering_id().alias("id"), _text_digest().alias("digest"))
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(keys_to_keep.hint("merge"), join_key, "semi")
        .drop(join_key)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, minimum ``id``, ``class_id`` and ``is_first``."""
    texts = docs.select(
        text_bytes().alias("text"),
        _text_digest().alias("digest"),
        F.col("doc_id").cast("long"),
    )
    schema = "digest binary, doc_id long, buckets array<long>"
    by_digest = map_slices(
        texts, partial(_compute_lsh_buckets, similarity), schema
    ).groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    with store(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "texts"
    ) as nodes:
        components = connected_components(_links(nodes.rows, texts, similarity))
        assignments = nodes.rows.join(components.hint("merge"), "node", "left").select(
            F.coalesce("component", "node").alias("component"),
            F.struct(ordering_id().alias("id"), "digest", "doc_id").alias("own"),
        )
        members = store(assignments, "components").rows
    representatives = members.groupBy("component").agg(F.min("own").alias("first"))
    return _look_up(members, representatives, "component").selectExpr(
        "own.digest", "own.id", "first.doc_id AS class_id", "own <=> first AS is_first"
    )


def _links(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``(source, target)`` edges to connect every class."""
    with _build_bucket_stars(nodes) as stars:
        candidate_nodes = nodes.join(
            stars.rows.select("node").distinct(), "node"
        ).select("digest", "node")
        candidate_texts = texts.join(candidate_nodes.hint("merge"), "digest").select(
            "node", "text"
        )
        contents = store(
            candidate_texts.dropDuplicates(["node"]), "candidate-texts"
        ).rows
        star_edges = stars.rows.filter("node <> centre.node")
        centre_pairs = star_edges.selectExpr(
            "node AS source", "centre.node AS target"
        ).distinct()
        verified_edges = store(
            _verified(centre_pairs, contents, similarity), "links"
        ).rows
        unresolved_texts = contents.join(
            _find_unresolved_members(star_edges, verified_edges).hint("merge"), "node"
        )
    return verified_edges.union(
        _verified(
            _generate_candidate_pairs(unresolved_texts, similarity),
            contents,
            similarity,
        )
    )


def _build_bucket_stars(nodes: DataFrame) -> Materialized:
    """Pair each ``node`` in each shared ``bucket`` with the bucket's ``centre``.

    The centre is the member with the most collisions across all bands. Among edited copies it tends
    to be the original, which is similar to more of them than any copy is.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = count_by(node_buckets, "bucket").filter("n > 1")
    centrality = F.sum("n").over(Window.partitionBy("node")).alias("reach")
    rank_key = F.struct(centrality, "node").alias("own")
    with store(
        _look_up(node_buckets, bucket_sizes, "bucket").select("bucket", rank_key),
        "buckets",
    ) as members:
        centres = members.rows.groupBy("bucket").agg(F.max("own").alias("centre"))
        stars = _look_up(members.rows, centres, "bucket").select(
            "bucket", "own.node", "centre"
        )
        return store(stars, "stars")


def _find_unresolved_members(
    star_edges: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Return the members of buckets not yet known to be connected, each with its ``group``.

    A node's group is the most central node it has a verified edge to, or itself if there is none.
    """
    join_condition = (F.col("node") == F.col("source")) & (
        F.col("centre.node") == F.col("target")
    )
    verified_centre = F.when(F.col("source").isNotNull(), F.col("centre"))
    best_centre = F.max(verified_centre).over(Window.partitionBy("node"))["node"]
    joined = star_edges.join(verified_edges.hint("merge"), join_condition, "left")
    assignments = joined.select(
        "bucket", "node", F.coalesce(best_centre, "node").alias("group")
    )
    members = store(assignments, "groups").rows
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    return (
        _look_up(members, bucket_flags.filter("mixed"), "bucket")
        .select("node", "group")
        .distinct()
    )


def _generate_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of ``texts`` from different groups that pass the prefix filter.

    With shingles ordered from rare to common, two texts have no overlap before their first shared
    shingle. They can therefore match only if both have most of their weight left at that point.
    """
    schema = "node long, group long, shingle long, weight long, total long"
    exploded = map_slices(
        texts.select("text", "node", "group"),
        partial(_explode_shingles, similarity),
        schema,
    )
    with store(exploded, "shingles") as shingles:
        doc_frequencies = count_by(shingles.rows, "shingle").filter("n > 1")
        suffix_window = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
        suffix_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        suffix_stats = F.struct(
            F.row_number().over(suffix_window).alias("shingles"),
            F.sum(F.col("weight") - 1).over(suffix_window).alias("repeats"),
            "total",
        )
        in_prefix = (
            F.expr("(own.shingles + own.repeats) / total")
            >= similarity.threshold - _ROUNDING_TOLERANCE
        )
        prefix_shingles = (
            _look_up(shingles.rows, doc_frequencies, "shingle")
            .withColumn("own", suffix_stats)
            .filter(in_prefix)
        )
        prefixes = store(
            prefix_shingles.select("shingle", "node", "group", "own"), "prefixes"
        ).rows

    # Every cross-group pair has a side outside the shingle's largest group, so probe only from it.
    group_sizes = prefixes.groupBy("shingle", "group").count().groupBy("shingle")
    largest_groups = group_sizes.agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    outside_largest = _look_up(prefixes, largest_groups, "shingle").filter(
        "group <> largest"
    )
    # Materialise, as Spark won't split skewed keys in a join reusing a prior join's partitioning.
    probes = store(outside_largest, "searching").rows
    partners = prefixes.toDF("shingle", "partner", "partner_group", "other")
    # Check the bound on distinct suffix statistics, which stay few however many texts share them.
    partner_stats = partners.select("shingle", "other").distinct()
    candidates = probes.join(partner_stats.hint("merge"), "shingle").filter(
        _similarity_upper_bound(F.col("own"), F.col("other"))
        >= similarity.threshold - _ROUNDING_TOLERANCE
    )
    pairs = candidates.join(partners.hint("merge"), ["shingle", "other"])
    edge_exprs = "least(node, partner) AS source", "greatest(node, partner) AS target"
    return pairs.filter("group <> partner_group").selectExpr(*edge_exprs).distinct()


def _similarity_upper_bound(a: Column, b: Column) -> Column:
    """Return the bound ``1 / (1/p + 1/q - 1)`` for texts sharing weight fractions p and q."""
    max_overlap = F.least(a["shingles"], b["shingles"])
    return 1 / (
        a["total"] / (max_overlap + a["repeats"])
        + b["total"] / (max_overlap + b["repeats"])
        - 1
    )


def _verified(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose full texts meet the similarity threshold."""
    for side in ("source", "target"):
        pairs = pairs.join(contents.toDF(side, f"{side}_text").hint("merge"), side)
    text_pairs = pairs.select("source_text", "target_text", "source", "target")
    return map_slices(
        text_pairs, partial(_verify_pairs, similarity), "source long, target long"
    )


def _look_up(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join to ``summary``, materialising it first so that Spark can split skewed keys."""
    return df.join(store(summary, "summary").rows.hint("merge"), key)


def _compute_lsh_buckets(
    similarity: SimilarityConfig, texts: pa.Array, digests: pa.Array, ids: pa.Array
) -> Columns:
    shingles = compute_weighted_shingles(TextBatch(texts), similarity.shingle_words)
    signatures = compute_signatures(shingles, similarity.bands * similarity.band_size)
    return digests, ids, list(compute_band_keys(signatures, similarity.bands))


def _explode_shingles(
    similarity: SimilarityConfig, texts: pa.Array, nodes: pa.Array, groups: pa.Array
) -> Columns:
    text_ids, hashes, weights = compute_weighted_shingles(
        TextBatch(texts), similarity.shingle_words
    )
    total_weights = np.bincount(text_ids, weights).astype(np.int64)
    return (
        nodes.take(text_ids),
        groups.take(text_ids),
        hashes.view(np.int64),
        weights,
        total_weights[text_ids],
    )


def _verify_pairs(
    similarity: SimilarityConfig,
    ours: pa.Array,
    theirs: pa.Array,
    sources: pa.Array,
    targets: pa.Array,
) -> Columns:
    encoded = pa.concat_arrays([ours, theirs]).dictionary_encode()
    shingles = compute_weighted_shingles(
        TextBatch(encoded.dictionary), similarity.shingle_words
    )
    shingles_by_text = [
        shingles.of_texts(text_id, text_id + 1)
        for text_id in range(len(encoded.dictionary))
    ]
    pairs = encoded.indices.to_numpy().reshape(2, -1).T
    scores = np.array(
        [
            probability_jaccard(shingles_by_text[a], shingles_by_text[b])
            for a, b in pairs
        ]
    )
    is_match = scores >= similarity.threshold - _ROUNDING_TOLERANCE
    return sources.filter(is_match), targets.filter(is_match)
