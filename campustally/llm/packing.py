"""Pack tokenised documents into sequences of bounded length, with little padding."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.llm.tasks import Columns, map_partitions
from campustally.llm.texts import text_bytes
from campustally.llm.tokens import ID_TYPE, DocumentEncoder

_PIECE_SCHEMA = (
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
)
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 4096,
    smallest_gap: int = 32,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of up to ``capacity``.

    Each output row has a unique ``sequence_id``, its ``ids`` as unpadded little-endian 32-bit
    integers, and its ``pieces``: their ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. A null or empty text yields only ``end_id``.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.

    Each partition is packed independently, so there is no shuffle. A long document is split into
    full sequences, and the remainder is placed as one piece. At the end of a partition, or when
    ``open_windows`` windows are open, the emptiest are split to fill gaps of ``smallest_gap`` or
    more in the others. Set ``smallest_gap`` to ``capacity`` to leave those gaps for padding.
    """
    if min(capacity, open_windows, smallest_gap) < 1:
        raise ValueError("capacity, open_windows and smallest_gap must be positive")
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packed_windows = pack(
            encoder.documents(batches), capacity, open_windows, smallest_gap
        )
        for windows in batched(packed_windows, max(_IDS_PER_BATCH // capacity, 1)):
            ids = [b"".join(piece.ids for piece in window) for window in windows]
            yield ids, [_get_piece_metadata(window) for window in windows]

    # Sort within partitions so that a retried task produces the same sequences.
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    sequences = map_partitions(
        sorted_texts,
        pack_partition,
        f"ids binary, pieces array<struct<{_PIECE_SCHEMA}>>",
    )
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def pack(
    documents: Iterable[tuple[int | None, bytes]],
    capacity: int,
    open_windows: int,
    smallest_gap: int,
) -> Iterator[Window]:
    """Pack a stream of documents and yield the completed windows."""
    packer = SumOfSquaresPacker(capacity)
    for doc_id, ids in documents:
        document = Piece(doc_id, len(ids) // ID_TYPE.itemsize, 0, ids)
        for start in range(0, document.length, capacity):
            if full_window := packer.place(document.part(start, start + capacity)):
                yield full_window
        if packer.waiting >= open_windows:
            yield from _fill_gaps(packer.drain(), capacity, smallest_gap)
    yield from _fill_gaps(packer.drain(), capacity, smallest_gap)


class SumOfSquaresPacker:
    """Online bin packing by Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006.

    ``counts[level]`` is the number of open windows at that fill level. Each piece is placed to
    minimise the sum of the squared counts, with ties going to the fullest window. This keeps gaps
    of many sizes available, so most pieces find an exact fit.
    """

    def __init__(self, capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.waiting = 0
        self._capacity = capacity
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for ``length`` tokens, or 0 for a new window."""
        source_counts = self.counts[: self._capacity - length + 1]
        target_counts = self.counts[length:]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add ``piece`` to the best window, and return that window if it is now full."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self._windows[level].pop()
            self._count(level, -1)
        window.append(piece)
        level += piece.length
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._count(level, 1)
        return None

    def drain(self) -> list[Window]:
        """Remove and return all open windows, emptiest first."""
        windows = [
            window
            for level in sorted(self._windows)
            for window in self._windows.pop(level)
        ]
        self.counts[:] = self.waiting = 0
        return windows

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.waiting += delta


def _fill_gaps(
    emptiest_first: list[Window], capacity: int, smallest_gap: int
) -> Iterator[Window]:
    windows = deque(emptiest_first)
    while windows:
        window = windows.pop()
        gap = capacity - sum(piece.length for piece in window)
        while windows and gap >= smallest_gap:
            piece = windows[0].pop()
            window.append(piece.part(0, gap))
            if piece.length > gap:
                windows[0].append(piece.part(gap, piece.length))
            elif not windows[0]:
                windows.popleft()
            gap -= window[-1].length
        yield window


def _get_piece_metadata(window: Window) -> list[tuple]:
    offsets = accumulate((piece.length for piece in window), initial=0)
    return [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets)
    ]
