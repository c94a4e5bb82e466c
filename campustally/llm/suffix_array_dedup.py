"""Exact substring deduplication: use suffix arrays to remove long byte strings seen earlier."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.llm import repeats
from campustally.llm.arrays import (
    sliding_uint64_view,
    gram_hashes,
    merge_spans,
    mix,
    ranges,
    find_runs,
)
from campustally.llm.deep_shallow import sort_suffixes
from campustally.llm.tasks import Columns, add_columns, map_groups, store
from campustally.llm.texts import TextBatch


@dataclass(frozen=True)
class _ByteWindowScheme:
    size: int

    @property
    def anchor_size(self) -> int:
        return 8 * max(self.size // 24, 1)

    def symbols(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return batch.data, batch.starts, batch.sizes

    def gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        return gram_hashes(
            mix(sliding_uint64_view(symbols).copy()), self.anchor_size // 8, stride=8
        )

    def in_bytes(
        self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> repeats.Bounds:
        return starts, ends

    def spelled(self, passage: bytes) -> bytes:
        return passage


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_suffixes: int = 100_000
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a previous document or at a lower offset in the same one. Matches may overlap,
    never cross documents, and are computed on the original input. Adds ``removed``, the maximal
    removed byte spans, and ``kept``, the remaining bytes. ``text`` is replaced with the remaining
    bytes, minus any partially removed characters. Null, empty and short texts are unchanged. Rows
    with the same id and text count as one document and are not deduplicated against each other.

    Suffixes are bucketed by anchor and sorted per bucket. A bucket larger than ``bucket_suffixes``
    is split by full window content, which bounds task memory without changing the result.
    """
    if min_bytes < 8:
        raise ValueError(f"repeats must be at least 8 bytes long, not {min_bytes}")

    def find_originals(stretches: DataFrame) -> DataFrame:
        earliest_df = stretches.withColumn("start", F.array_min("starts")).drop(
            "starts"
        )
        rebucketed_df = _split_skewed_buckets(earliest_df, min_bytes, bucket_suffixes)
        return map_groups(
            rebucketed_df,
            "anchor",
            partial(_find_first_occurrences, min_bytes),
            repeats.RUNS_SCHEMA,
        )

    spans_df = repeats.with_repeated_spans(
        docs, _ByteWindowScheme(min_bytes), find_originals
    )
    content = F.col("text").cast("string").cast("binary")
    return add_columns(
        spans_df, _remove_spans, "text string, kept binary", content, "removed"
    )


def _split_skewed_buckets(
    stretches: DataFrame, size: int, max_suffixes: int
) -> DataFrame:
    """Explode segments in oversized buckets into distinct windows, rebucketed by content hash."""
    bucket_sizes_df = stretches.groupBy("anchor").agg(
        F.sum("windows").alias("suffixes")
    )
    skewed_keys = store(
        bucket_sizes_df.filter(F.col("suffixes") > max_suffixes).select("anchor"),
        "crowded-buckets",
    )
    if not skewed_keys.count:
        return stretches
    corpus_position = F.struct(
        "id", "variant", (F.col("start") + F.col("shift")).alias("start")
    )
    windows_df = (
        stretches.join(skewed_keys.for_join(), "anchor", "semi")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .groupBy(F.substring("content", F.col("shift") + 1, size).alias("content"))
        .agg(F.min(corpus_position).alias("earliest"))
        .selectExpr(
            "xxhash64(content) AS anchor", "content", "1 AS windows", "earliest.*"
        )
    )
    return stretches.join(skewed_keys.for_join(), "anchor", "anti").unionByName(
        windows_df
    )


def _find_first_occurrences(size: int, stretches: pa.RecordBatch) -> Columns:
    """Return the first occurrence of each distinct window, merged into runs."""
    # Sort in corpus order so that a window's first occurrence has the lowest position.
    sort_keys = ("anchor", "id", "variant", "start")
    stretches = stretches.sort_by([(name, "ascending") for name in sort_keys])
    batch = TextBatch(stretches["content"])
    window_counts = stretches["windows"].to_numpy()
    bucket_starts, _ = find_runs(stretches["anchor"].to_numpy())
    bucket_sizes = np.add.reduceat(window_counts, bucket_starts, dtype=np.int64)
    suffix_array, is_tied = sort_suffixes(
        batch.data, ranges(batch.starts, window_counts), bucket_sizes, size
    )

    first_positions = np.sort(
        np.minimum.reduceat(suffix_array, np.flatnonzero(~is_tied))
    )
    positions, ends = merge_spans(first_positions, first_positions + 1)
    row_idx = np.searchsorted(batch.starts, positions, "right") - 1
    starts = stretches["start"].to_numpy()[row_idx] + positions - batch.starts[row_idx]
    packed = repeats.pack_runs(starts, ends - positions)
    return stretches["id"].take(row_idx), stretches["variant"].take(row_idx), packed


def _remove_spans(contents: pa.Array, removed: pa.ListArray) -> Columns:
    texts, retained_bytes = [], []
    for content, spans in zip(contents.to_pylist(), removed.to_pylist()):
        parts = [(content or b"")[part] for part in repeats.get_retained_slices(spans)]
        decoded_text = "".join(part.decode(errors="ignore") for part in parts)
        texts.append(None if content is None else decoded_text)
        retained_bytes.append(b"".join(parts))
    return texts, retained_bytes
