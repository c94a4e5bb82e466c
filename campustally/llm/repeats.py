"""Suffix selection and span detection shared by both passage deduplication methods.

A *window* is a fixed number of consecutive bytes or words in one document. Indexing the suffix at
every window would shuffle the corpus many times over, so windows are prefiltered with no false
negatives. A window's *anchor* is the minimum hash of its n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal windows have equal anchors, so a window whose anchor is unique in the
corpus cannot be a duplicate. Adjacent windows usually share an anchor and are shuffled together as
one *segment* of text. Hashes only select candidates; the index compares the text itself.

Documents are keyed by ``id`` and ``variant``. A ``run`` is a start offset and a window count
packed into one integer.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.llm.arrays import (
    merge_spans,
    ranges,
    find_runs,
    start_offsets,
    window_minima,
)
from campustally.llm.tasks import (
    Columns,
    add_columns,
    map_slices,
    store,
    unique_column_name,
)
from campustally.llm.texts import (
    TextBatch,
    ordering_id,
    split_buffer,
    text_bytes,
    text_variant,
)
from campustally.sources.scratch import Materialized

Bounds = tuple[np.ndarray, np.ndarray]

RUNS_SCHEMA = "id long, variant int, run long"

_DOCUMENT_KEY = ["id", "variant"]
_SEGMENTS_SCHEMA = (
    "anchor long, content binary, windows int, id long, variant int, starts array<long>"
)
_MAX_SEGMENT_WINDOWS = 255
_WINDOWS_PER_BATCH = 1 << 15
_TEXT_STRIDE = 1 << 32


class WindowScheme(Protocol):
    """Defines how texts are split into symbols and into windows of ``size`` symbols."""

    size: int
    anchor_size: int

    def symbols(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of all symbols, plus each text's offset and length in it."""

    def gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        """Hash every n-gram of ``anchor_size`` symbols."""

    def in_bytes(
        self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> Bounds:
        """Convert symbol ranges to byte ranges in the batch's buffer."""

    def spelled(self, passage: bytes) -> bytes:
        """Normalize the passage so that equal symbols have identical bytes."""


class _Segments(NamedTuple):
    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_count: np.ndarray


def pack_runs[Values: (np.ndarray, Column)](
    starts: Values, windows: Values | int
) -> Values:
    return starts * (_MAX_SEGMENT_WINDOWS + 1) + windows


def _unpack_runs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(packed, _MAX_SEGMENT_WINDOWS + 1)


def with_repeated_spans(
    docs: DataFrame,
    windows: WindowScheme,
    find_originals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``removed``: the maximal ``[start, end)`` spans covered by duplicate windows.

    ``find_originals`` implements the index. It receives one row per distinct candidate segment:
    its ``anchor``, ``content`` and number of ``windows``, the earliest document containing it and
    its ``starts`` there. It returns the runs of windows that are first occurrences, using
    ``RUNS_SCHEMA``. All other candidates are duplicates.
    """
    texts = docs.select(
        text_bytes().alias("text"),
        ordering_id().alias("id"),
        text_variant().alias("variant"),
    )
    with (
        _find_candidate_runs(texts, windows) as candidates,
        _deduplicate_segments(texts, candidates.rows, windows) as segments,
    ):
        originals_by_doc = find_originals(segments.rows).groupBy(*_DOCUMENT_KEY)
        runs_df = candidates.rows.join(
            originals_by_doc.agg(F.collect_list("run").alias("originals")),
            _DOCUMENT_KEY,
            "left",
        )
        all_runs = F.concat("runs", F.coalesce("originals", F.array()))
        schema = "removed array<struct<start: long, end: long>>"
        spans = add_columns(
            runs_df, partial(_compute_repeated_spans, windows.size), schema, all_runs
        )
        temp_col = unique_column_name(docs, "found")
        spans_struct = F.struct(*_DOCUMENT_KEY, "removed").alias(temp_col)
        spans = store(
            spans.filter(F.size("removed") > 0).select(spans_struct), "repeated-spans"
        )
    join_condition = (F.col(temp_col)["id"] == ordering_id()) & (
        F.col(temp_col)["variant"] == text_variant()
    )
    removed = F.coalesce(F.col(temp_col)["removed"], F.array())
    return (
        docs.join(spans.for_join(), join_condition, "left")
        .withColumn("removed", removed)
        .drop(temp_col)
    )


def get_retained_slices(removed: list[dict[str, int]]) -> list[slice]:
    """Return the slices before, between and after the ``removed`` spans of one document."""
    bounds = [0, *(span[key] for span in removed for key in ("start", "end")), None]
    return [slice(start, end) for start, end in zip(bounds[::2], bounds[1::2])]


def _find_candidate_runs(texts: DataFrame, windows: WindowScheme) -> Materialized:
    """Collect each document's ``runs`` with a non-unique anchor, omitting documents with none."""
    runs_df = map_slices(
        texts, partial(_list_anchored_runs, windows), f"anchor long, {RUNS_SCHEMA}"
    )
    count_anchors = partial(_count_anchors, windows)
    counts_df = map_slices(texts.select("text"), count_anchors, "anchor long, n long")
    recurring_df = (
        counts_df.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").drop("n")
    )
    with store(recurring_df, "recurring-anchors") as anchors:
        candidates_by_doc = runs_df.join(
            anchors.rows.hint("merge"), "anchor", "semi"
        ).groupBy(*_DOCUMENT_KEY)
        return store(
            candidates_by_doc.agg(F.collect_set("run").alias("runs")), "suspects"
        )


def _deduplicate_segments(
    texts: DataFrame, suspects: DataFrame, windows: WindowScheme
) -> Materialized:
    """Deduplicate segments, merging copies before the shuffle however many documents share them.

    Candidate passages are materialized first, so the shuffle of ``texts`` is freed before this one.
    """
    candidates_df = texts.join(suspects.hint("merge"), _DOCUMENT_KEY).select(
        "text", *_DOCUMENT_KEY, "runs"
    )
    schema = (
        "passages binary, id long, variant int, sizes array<long>, starts array<long>"
    )
    with store(
        map_slices(candidates_df, partial(_extract_passages, windows), schema),
        "passages",
    ) as passages:
        segments_df = map_slices(
            passages.rows, partial(_extract_segments, windows), _SEGMENTS_SCHEMA
        )
        earliest = F.min(F.struct(*_DOCUMENT_KEY, "starts")).alias("earliest")
        distinct_df = segments_df.groupBy("anchor", "content", "windows").agg(earliest)
        return store(
            distinct_df.select("anchor", "content", "windows", "earliest.*"),
            "stretches",
        )


def _split_into_segments(batch: TextBatch, windows: WindowScheme) -> _Segments:
    """Split each text's windows into runs that share an anchor."""
    symbols, text_starts, lengths = windows.symbols(batch)
    change_points, anchors, entry_positions = _find_anchor_changes(symbols, windows)
    ends = text_starts + np.maximum(lengths - windows.size + 1, 0)
    bounds = np.sort(np.concatenate([change_points, text_starts, ends]))
    segment_counts = -(-np.diff(bounds) // _MAX_SEGMENT_WINDOWS)
    positions = np.repeat(bounds[:-1], segment_counts) + _MAX_SEGMENT_WINDOWS * ranges(
        0, segment_counts
    )
    counts = np.diff(positions, append=bounds[-1])
    text_idx = np.searchsorted(text_starts, positions, "right") - 1
    in_bounds = (text_idx >= 0) & (positions < ends[text_idx])
    text_idx = text_idx[in_bounds]
    positions = positions[in_bounds]
    counts = counts[in_bounds]
    segment_anchors = anchors[np.searchsorted(change_points, positions, "right") - 1]
    # In periodic text the anchor recurs within a segment, whose windows may duplicate each other.
    recurrences = np.searchsorted(
        entry_positions, positions + counts
    ) - np.searchsorted(entry_positions, positions + 1)
    return _Segments(
        text_idx,
        positions,
        positions - text_starts[text_idx],
        counts,
        segment_anchors,
        1 + recurrences,
    )


def _find_anchor_changes(
    symbols: np.ndarray, windows: WindowScheme
) -> tuple[np.ndarray, ...]:
    """Return anchor change points, their anchors, and the windows whose last n-gram is the anchor."""
    grams_per_window = windows.size - windows.anchor_size + 1
    empty = np.empty(0, np.int64)
    change_points = [empty]
    anchors = [empty]
    entry_positions = [empty]
    for offset in range(0, len(symbols) - windows.size + 1, _WINDOWS_PER_BATCH):
        chunk = symbols[offset : offset + _WINDOWS_PER_BATCH + windows.size - 1]
        hashes = windows.gram_hashes(chunk).view(np.int64)
        min_hashes = window_minima(hashes, grams_per_window)
        run_starts, _ = find_runs(min_hashes)
        change_points.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
        entry_positions.append(
            offset + np.flatnonzero(hashes[grams_per_window - 1 :] == min_hashes)
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    run_starts, _ = find_runs(anchors)
    return (
        change_points[run_starts],
        anchors[run_starts],
        np.concatenate(entry_positions),
    )


def _count_anchors(windows: WindowScheme, texts: pa.Array) -> Columns:
    segments = _split_into_segments(TextBatch(texts), windows)
    return segments.anchor, segments.anchor_count


def _list_anchored_runs(
    windows: WindowScheme, texts: pa.Array, ids: pa.Array, variants: pa.Array
) -> Columns:
    segments = _split_into_segments(TextBatch(texts), windows)
    packed = pack_runs(segments.start, segments.windows)
    return (
        segments.anchor,
        ids.take(segments.text),
        variants.take(segments.text),
        packed,
    )


def _extract_passages(
    windows: WindowScheme,
    texts: pa.Array,
    ids: pa.Array,
    variants: pa.Array,
    suspects: pa.ListArray,
) -> Columns:
    """Merge candidate runs into passages, concatenated per document with their sizes and starts."""
    batch = TextBatch(texts)
    text_idx = pc.list_parent_indices(suspects).to_numpy()
    _, text_starts, _ = windows.symbols(batch)
    starts, counts = _unpack_runs(suspects.flatten().to_numpy())
    positions = text_idx * _TEXT_STRIDE + starts
    span_starts, span_ends = merge_spans(
        np.sort(positions), np.sort(positions + counts)
    )
    text_idx, starts = np.divmod(span_starts, _TEXT_STRIDE)
    passages = _extract_window_text(
        batch, windows, text_starts[text_idx] + starts, span_ends - span_starts
    )
    contents = pa.array(map(windows.spelled, passages), pa.binary())
    group_by_text = partial(
        pa.ListArray.from_arrays, np.searchsorted(text_idx, np.arange(len(batch) + 1))
    )
    concatenated = pc.binary_join(group_by_text(contents), b"")
    return (
        concatenated,
        ids,
        variants,
        group_by_text(pc.binary_length(contents)),
        group_by_text(starts),
    )


def _extract_segments(
    windows: WindowScheme,
    passages: pa.Array,
    ids: pa.Array,
    variants: pa.Array,
    sizes: pa.ListArray,
    passage_starts: pa.ListArray,
) -> Columns:
    offsets = start_offsets(sizes.flatten().to_numpy())
    batch = TextBatch(split_buffer(b"".join(passages.to_pylist()), offsets))
    segments = _split_into_segments(batch, windows)
    contents = pa.array(
        _extract_window_text(batch, windows, segments.position, segments.windows),
        pa.binary(),
    )
    doc_idx = pc.list_parent_indices(sizes).to_numpy()[segments.text]
    starts = passage_starts.flatten().to_numpy()[segments.text] + segments.start

    dedup_keys = doc_idx << 32 | contents.dictionary_encode().indices.to_numpy()
    order = np.argsort(dedup_keys, kind="stable")
    group_starts, _ = find_runs(dedup_keys[order])
    unique_idx = order[group_starts]
    return (
        segments.anchor[unique_idx],
        contents.take(unique_idx),
        segments.windows[unique_idx],
        ids.take(doc_idx[unique_idx]),
        variants.take(doc_idx[unique_idx]),
        pa.ListArray.from_arrays(np.append(group_starts, len(order)), starts[order]),
    )


def _extract_window_text(
    batch: TextBatch, windows: WindowScheme, positions: np.ndarray, counts: np.ndarray
) -> list[bytes]:
    starts, ends = windows.in_bytes(
        batch, positions, positions + counts + windows.size - 1
    )
    return [
        batch.buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _compute_repeated_spans(size: int, documents: pa.ListArray) -> Columns:
    """Compute duplicate spans from the symmetric difference of candidate and first-occurrence runs."""
    removed = []
    for packed in documents:
        starts, counts = _unpack_runs(packed.values.to_numpy())
        bounds, occurrences = np.unique(
            np.append(starts, starts + counts), return_counts=True
        )
        bounds = bounds[occurrences % 2 == 1]
        starts, ends = merge_spans(bounds[::2], bounds[1::2] + size - 1)
        removed.append(list(zip(starts.tolist(), ends.tolist())))
    return [removed]
