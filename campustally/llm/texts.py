"""Spark column expressions for documents, and NumPy views over batches of text."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from campustally.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64_view,
    mix,
    ranges,
    start_offsets,
)

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_MAX_DOC_ID = 2**63 - 1
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def ordering_id() -> Column:
    """Return ``doc_id`` as a sort key with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def text_variant() -> Column:
    """Return a hash of ``text`` that distinguishes and orders documents with the same id."""
    return F.hash(text_bytes())


def normalise_whitespace(text: bytes) -> bytes:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    trimmed = text.translate(WHITESPACE_TO_SPACE).strip()
    return b" ".join(trimmed.split()) if b"  " in trimmed else trimmed


class TextBatch:
    """UTF-8 texts packed into one buffer, separated and surrounded by whitespace."""

    def __init__(self, texts: pa.Array):
        self.texts: list[bytes] = texts.to_pylist()
        self.buffer = b"\n".join([b"", *self.texts, b"\n" * 8])
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = start_offsets(self.sizes + 1) + 1

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Start and end offsets in the buffer, one row per word."""
        is_space = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        return (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2)

    @cached_property
    def first_words(self) -> np.ndarray:
        """Index of each text's first word within the batch."""
        return np.searchsorted(self.word_bounds.ravel(), self.starts) // 2

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.first_words, append=len(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        starts, ends = self.word_bounds.T
        hashes = self._chunk_hashes(starts, ends - starts)
        long_words = np.flatnonzero(ends - starts > 8)
        n_tail_chunks = (ends[long_words] - starts[long_words] - 1) // 8
        offsets = np.repeat(starts[long_words], n_tail_chunks) + 8 * ranges(
            1, n_tail_chunks
        )
        tail_hashes = self._chunk_hashes(
            offsets, np.repeat(ends[long_words], n_tail_chunks) - offsets
        )
        hashes[long_words] = mix(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, start_offsets(n_tail_chunks))
        )
        return hashes

    def _chunk_hashes(self, offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = (
            sliding_uint64_view(self.data)[offsets]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return mix(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO)


def split_buffer(buffer: bytes | np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``buffer`` at the byte offsets ``starts`` into a zero-copy Arrow binary array."""
    data = pa.py_buffer(buffer)
    offsets = pa.array(np.append(starts, data.size), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data])
