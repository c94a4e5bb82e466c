"""Compute text statistics for the quality filters and join them with labels."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.llm.arrays import gram_hashes, mix, segment_ids, ranges, find_runs
from campustally.llm.tasks import Columns, add_columns, store
from campustally.llm.texts import TextBatch, text_bytes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_COLUMNS = (
    "log_words",
    "mean_word_length",
    "log_words_per_line",
    "symbol_share",
    "digit_share",
    "capital_share",
    "punctuation_share",
    "sentences_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "duplicate_line_share",
    "repeated_word_share",
    "byte_entropy",
)

_REPEAT_WINDOW = 5
_SEGMENT_WORDS = 100
_SHORT_WORD_BYTES = 3

# Byte values in each character class.
_BYTE_CLASSES = {
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "digit": b"0123456789",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "punctuation": b"!\"'()+,-./:;=?@[\\]^_`{}~",
    "sentence_end": b".!?",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``FEATURE_COLUMNS`` for each full text (all 0 if empty or null).

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any 5-gram that occurs more than once in the text.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in FEATURE_COLUMNS
    ]
    return add_columns(
        docs,
        partial(measure, COUNT_COLUMNS + FEATURE_COLUMNS),
        ", ".join(fields),
        text_bytes(),
    )


def compute_labelled_statistics(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id``, the statistics and ``label`` for each document labelled 0 or 1 in ``labels``.

    Null ids and null labels are treated as unlabelled. Multiple labels for one id are averaged.
    """
    valid_labels_df = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = store(
        valid_labels_df.groupBy("doc_id").agg(F.avg("label").alias("label")), "labels"
    )
    stats_df = with_statistics(
        mean_labels.prefilter(docs.select("doc_id", "text"), "doc_id")
    )
    return stats_df.drop("text").join(mean_labels.for_join(), "doc_id")


def is_held_out(num_folds: int = 4, test_fold: int = 2) -> Column:
    """Return whether ``doc_id`` is in the held-out test fold. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(test_fold)


def measure(names: tuple[str, ...], texts: pa.Array) -> Columns:
    """Compute the named counts and features for UTF-8 ``texts``."""
    batch = TextBatch(texts)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in batch.texts
        ]
    )
    class_counts = {
        name: histograms[:, list(values)].sum(axis=1)
        for name, values in _BYTE_CLASSES.items()
    }
    n_words = batch.word_counts
    n_chars = batch.sizes - class_counts["space"] - class_counts["continuation"]
    n_lines, n_dup_lines = np.array([_count_lines(text) for text in batch.texts]).T
    (n_short, n_distinct, n_top_word), n_repeated = _compute_diversity_counts(
        batch
    ), _count_repeated_words(batch)
    frequencies = _safe_ratio(histograms, batch.sizes[:, None])
    stats = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeated,
        "log_words": np.log1p(n_words),
        "mean_word_length": _safe_ratio(n_chars, n_words),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "symbol_share": _safe_ratio(class_counts["symbol"], n_chars),
        "digit_share": _safe_ratio(class_counts["digit"], n_chars),
        "capital_share": _safe_ratio(class_counts["capital"], n_chars),
        "punctuation_share": _safe_ratio(class_counts["punctuation"], n_chars),
        "sentences_per_word": _safe_ratio(class_counts["sentence_end"], n_words),
        "short_word_share": _safe_ratio(n_short, n_words),
        "distinct_word_share": _safe_ratio(n_distinct, n_words),
        "top_word_share": _safe_ratio(n_top_word, n_words),
        "duplicate_line_share": _safe_ratio(n_dup_lines, n_lines),
        "repeated_word_share": _safe_ratio(n_repeated, n_words),
        "byte_entropy": (
            frequencies * np.log2(1 / np.maximum(frequencies, 1e-300))
        ).sum(axis=1),
    }
    return [stats[name] for name in names]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _compute_diversity_counts(batch: TextBatch) -> tuple[np.ndarray, ...]:
    """Count each text's short words, distinct words and occurrences of the most frequent word.

    The last two are computed per segment and summed. Over a whole text the type-token ratio falls
    with length, which would make long texts look repetitive.
    """
    text_idx = segment_ids(batch.word_counts)
    is_segment_start = ranges(0, batch.word_counts) % _SEGMENT_WORDS == 0
    segment_idx = np.cumsum(is_segment_start) - 1
    # Salt the hashes with the segment index so one sort groups equal words within each segment.
    hashes = batch.word_hashes + segment_idx.view(np.uint64)
    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order])
    top_counts = np.zeros(is_segment_start.sum(), np.int64)
    np.maximum.at(top_counts, segment_idx[order[run_starts]], run_lengths)

    sum_by_text = partial(np.bincount, minlength=len(batch))
    short_word_text_idx = text_idx[
        np.diff(batch.word_bounds)[:, 0] <= _SHORT_WORD_BYTES
    ]
    return (
        sum_by_text(short_word_text_idx),
        sum_by_text(text_idx[order[run_starts]]),
        sum_by_text(text_idx[is_segment_start], top_counts),
    )


def _count_repeated_words(batch: TextBatch) -> np.ndarray:
    text_idx = segment_ids(batch.word_counts)
    ngram_hashes = gram_hashes(
        mix(batch.word_hashes + text_idx.view(np.uint64)), _REPEAT_WINDOW
    )
    order = np.argsort(ngram_hashes)
    _, run_lengths = find_runs(ngram_hashes[order])
    duplicate_starts = order[np.repeat(run_lengths > 1, run_lengths)]
    is_covered = np.zeros(len(text_idx), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[duplicate_starts + offset] = True
    return np.bincount(text_idx[is_covered], minlength=len(batch))
