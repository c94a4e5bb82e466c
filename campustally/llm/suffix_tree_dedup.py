"""Deduplicate word sequences across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under each prefix can be
built independently. Prefixes are extended until their suffixes fit in memory, as in Mansour et al.,
"ERA", 2011, so rare words keep a short prefix and common phrases get a long one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.llm import repeats
from campustally.llm.arrays import gram_hashes, segment_ids, find_runs, start_offsets
from campustally.llm.tasks import Columns, add_columns, map_groups, store
from campustally.llm.texts import TextBatch, normalise_whitespace
from campustally.sources.sizes import shuffle_partitions

_MIN_SUBTREE_SIZE = 1000


@dataclass(frozen=True)
class _WordWindowScheme:
    size: int

    @property
    def anchor_size(self) -> int:
        return max(self.size // 2, 1)

    def symbols(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return batch.word_hashes, batch.first_words, batch.word_counts

    def gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        return gram_hashes(symbols, self.anchor_size)

    def in_bytes(
        self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> repeats.Bounds:
        return batch.word_bounds[starts, 0], batch.word_bounds[ends - 1, 1]

    def spelled(self, passage: bytes) -> bytes:
        return normalise_whitespace(passage)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, subtree_suffixes: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in an earlier document.

    Words are compared exactly, ignoring the whitespace between them, and duplicates are detected
    on the original input. Repeats within a single document are kept. Null, empty and short texts
    are unchanged. Rows with the same id and text count as one document, so they are not
    deduplicated against each other.

    Adds ``n_words`` (the input word count), ``removed`` (the maximal spans of removed words) and
    ``kept`` (the remaining words in UTF-8, joined by single spaces). Each removed word is deleted
    from ``text`` along with its trailing whitespace.

    ``subtree_suffixes`` bounds per-task memory and does not affect the result.
    """
    if min_words < 1:
        raise ValueError(f"repeats must be at least one word long, not {min_words}")
    find_originals = partial(_find_originals, min_words, subtree_suffixes)
    spans_df = repeats.with_repeated_spans(
        docs, _WordWindowScheme(min_words), find_originals
    )
    content = F.col("text").cast("string").cast("binary")
    schema = "text binary, kept binary, n_words long"
    deduped_df = add_columns(spans_df, _remove_spans, schema, content, "removed")
    return deduped_df.withColumn("text", F.col("text").cast("string"))


def _find_originals(size: int, limit: int, stretches: DataFrame) -> DataFrame:
    """Return the runs of windows that do not occur in an earlier document.

    Identical stretches are already merged, so anchors can be used as a filter again: a stretch
    with a unique anchor cannot match another one and skips the suffix tree.
    """
    counts_df = stretches.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum("windows").alias("all")
    )
    shared_anchors = store(counts_df.filter("n > 1").drop("n"), "shared-anchors")
    anchors_df = shared_anchors.for_join(shared_anchors.rows.select("anchor"))
    unique_df = stretches.join(anchors_df, "anchor", "anti").withColumn(
        "start", F.explode("starts")
    )
    unique_runs_df = unique_df.select(
        "id", "variant", repeats.pack_runs(F.col("start"), F.col("windows"))
    )

    # A subtree that fits in memory can still cause skew, so also cap it at the average task size.
    (total_windows,) = shared_anchors.rows.agg(F.zeroifnull(F.sum("all"))).first()
    task_size = max(
        total_windows // shuffle_partitions(stretches.sparkSession), _MIN_SUBTREE_SIZE
    )
    candidates_df = store(
        stretches.join(anchors_df, "anchor", "semi"), "meeting-stretches"
    ).rows
    prefixed_df = _with_prefixes(
        _suffixes(candidates_df, size), size, min(limit, task_size)
    ).withColumns(
        {"prefix": F.xxhash64("prefix"), "suffix": F.col("suffix").cast("binary")}
    )
    tree_runs_df = map_groups(
        prefixed_df,
        "prefix",
        partial(_find_first_document_windows, size),
        repeats.RUNS_SCHEMA,
    )
    return tree_runs_df.union(unique_runs_df)


def _suffixes(stretches: DataFrame, size: int) -> DataFrame:
    """Return one suffix per window, truncated to ``size`` words, the maximum depth searched."""
    windows_df = stretches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    full_suffix = F.expr(
        f"substring_index(string(content), ' ', shift - windows - {size - 1})"
    )
    suffix = F.substring_index(full_suffix, " ", size).alias("suffix")
    return windows_df.select(suffix, "id", "variant", "starts", "shift")


def _with_prefixes(suffixes: DataFrame, size: int, limit: int) -> DataFrame:
    """Add each suffix's shortest ``prefix`` that is shared by at most ``limit`` suffixes.

    A full-length prefix that still exceeds the limit is itself a full-depth node, so its leaves
    are identical and need no tree. Only those in its first document can be originals, so the rest
    are filtered out.
    """

    def prefix(n_words: int) -> Column:
        return F.substring_index("suffix", " ", n_words)

    doc_key = F.struct("id", "variant")
    n_words, prefixed_df = 1, suffixes.withColumn("prefix", prefix(1))
    while True:
        counts_df = prefixed_df.groupBy("prefix").agg(F.count("*").alias("crowd"))
        hot_prefixes = store(
            counts_df.filter(F.col("crowd") > limit), "crowded-prefixes"
        )
        if not hot_prefixes.count:
            return prefixed_df
        if n_words == size:
            break
        n_words = min(2 * n_words, size)
        extended_prefix = F.when(F.col("crowd").isNull(), F.col("prefix")).otherwise(
            prefix(n_words)
        )
        joined_df = prefixed_df.join(hot_prefixes.for_join(), "prefix", "left")
        prefixed_df = joined_df.withColumn("prefix", extended_prefix).drop("crowd")
    hot_groups = prefixed_df.join(hot_prefixes.for_join(), "prefix", "semi").groupBy(
        "prefix"
    )
    first_docs = store(hot_groups.agg(F.min(doc_key).alias("first")), "crowded-nodes")
    joined_df = prefixed_df.join(first_docs.for_join(), "prefix", "left")
    return joined_df.filter(F.col("first").isNull() | (F.col("first") == doc_key)).drop(
        "first"
    )


def _find_first_document_windows(size: int, suffixes: pa.RecordBatch) -> Columns:
    """Return the windows that belong to the earliest document under each full-depth node."""
    suffixes = suffixes.sort_by([("id", "ascending"), ("variant", "ascending")])
    _, rows_per_doc = find_runs(
        suffixes["id"].to_numpy(), suffixes["variant"].to_numpy()
    )
    doc_idx = segment_ids(rows_per_doc)
    words = pc.split_pattern(suffixes["suffix"], " ").flatten()
    symbols = words.dictionary_encode().indices.to_numpy().reshape(-1, size)

    is_original = np.zeros(len(suffixes), bool)
    for leaves, counts in iter_deep_nodes(symbols, suffixes["prefix"].to_numpy()):
        first_doc_idx = np.minimum.reduceat(doc_idx[leaves], start_offsets(counts))
        is_original[leaves] = doc_idx[leaves] == np.repeat(first_doc_idx, counts)

    originals = suffixes.drop_columns("suffix").filter(is_original)
    row_idx = pc.list_parent_indices(originals["starts"])
    starts = (
        originals["starts"].flatten().to_numpy()
        + originals["shift"].take(row_idx).to_numpy()
    )
    return (
        originals["id"].take(row_idx),
        originals["variant"].take(row_idx),
        repeats.pack_runs(starts, 1),
    )


def iter_deep_nodes(
    symbols: np.ndarray, subtree_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build compacted trees over the rows of ``symbols`` top-down and yield their full-depth nodes.

    A node's edge covers the longest common prefix (LCP) of its suffixes, and the next symbol splits
    them into children (Giegerich, Kurtz and Stoye, "Efficient implementation of lazy suffix trees",
    2003). Each level yields the leaves of its full-depth nodes, grouped by node, and the leaf count
    of each node. A node with multiple leaves is a repeat.
    """
    full_depth = symbols.shape[1]
    leaves = np.arange(len(symbols))
    child_keys = subtree_ids
    while len(leaves):
        order = np.argsort(child_keys)
        leaves, (node_starts, counts) = leaves[order], find_runs(child_keys[order])
        mismatches = symbols[leaves] != np.repeat(
            symbols[leaves[node_starts]], counts, axis=0
        )
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), full_depth
        )
        depth = np.minimum.reduceat(lcp_lengths, node_starts)
        node_ids = segment_ids(counts)
        is_full_depth = depth[node_ids] == full_depth
        yield leaves[is_full_depth], counts[depth == full_depth]
        leaves = leaves[~is_full_depth]
        node_ids = node_ids[~is_full_depth]
        child_keys = node_ids << 32 | symbols[leaves, depth[node_ids]]


def _remove_spans(contents: pa.Array, removed: pa.ListArray) -> Columns:
    batch = TextBatch(contents.fill_null(b""))
    texts = contents.to_pylist()
    for i, spans in enumerate(removed.to_pylist()):
        if spans:
            text, first_word, n_words = (
                texts[i],
                batch.first_words[i],
                batch.word_counts[i],
            )
            starts = (
                batch.word_bounds[first_word : first_word + n_words, 0]
                - batch.starts[i]
            )
            offsets = np.append(starts, len(text))
            byte_spans = [
                {bound: offsets[word_idx] for bound, word_idx in span.items()}
                for span in spans
            ]
            texts[i] = b"".join(
                text[part] for part in repeats.get_retained_slices(byte_spans)
            )
    return (
        texts,
        [normalise_whitespace(text or b"") for text in texts],
        batch.word_counts,
    )
