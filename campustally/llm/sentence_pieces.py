"""Encode texts as SentencePiece ids and decode ids back to text."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm.arrays import ranges
from campustally.llm.piece_model import PieceType, Piece, parse_model
from campustally.llm.piece_transducer import SPACE_MARK, PieceTransducer
from campustally.llm.tasks import Columns, add_columns
from campustally.llm.texts import split_buffer, text_bytes
from campustally.llm.tokens import read_vocabulary
from campustally.llm.word_cache import TEXT_BYTES_PER_CALL, WordCache

# SentencePiece's surface form for an unknown id.
_UNKNOWN_SURFACE = " ⁇ ".encode()
# Never valid in UTF-8, so this sentinel distinguishes a text's first word from the same word elsewhere.
_TEXT_START = b"\xff"


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add the SentencePiece ``ids`` and ``lossless``, which is true if they decode back to the text.

    Null and empty texts have no ids and are lossless. Encoding is lossy if the text contains U+2581,
    which decodes to a space, or characters that the model drops, normalizes or treats as unknown.
    A text that is empty after normalization has no ids. Invalid UTF-8 is treated as U+FFFD. BPE and
    unigram models are supported, unless they have user-defined pieces.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(model.value)
        ids = codec.encode(texts)
        return ids, pc.equal(codec.decode(ids), texts)

    valid_utf8 = F.make_valid_utf8(text_bytes().cast("string")).cast("binary")
    schema = "ids array<int>, lossless boolean"
    return add_columns(
        docs, encode_batch, schema, valid_utf8, slice_size=TEXT_BYTES_PER_CALL
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` array into a ``text`` column, which is null for a null array.

    Control ids produce no output. Null and out-of-vocabulary ids are treated as the unknown id,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    ids = F.col("ids").cast("array<long>")
    decoded_df = add_columns(
        df, lambda ids: [_get_codec(model.value).decode(ids)], "text binary", ids
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    content = read_vocabulary(spark, path)
    parse_model(content)
    return spark.sparkContext.broadcast(content)


class _Codec:
    """SentencePiece encoder and decoder with a per-word cache.

    If no piece crosses a word boundary, every lattice path passes through the start of each word.
    The shortest path is then the concatenation of the per-word paths, which can be cached.
    """

    def __init__(self, content: bytes):
        model = parse_model(content)
        self._transducer = PieceTransducer(model)
        self._cache = WordCache(self._encode_words)
        self._rewrites = bool(model.character_map) or model.squeezes_spaces
        vocabulary = {piece.text for piece in model.pieces}
        spans_words = any(SPACE_MARK in text.lstrip(SPACE_MARK) for text in vocabulary)
        self._by_word = SPACE_MARK in vocabulary and not spans_words
        self._unknown = len(model.pieces)
        has_prefix = model.adds_prefix or model.squeezes_spaces
        leading_surfaces = [
            *(_decode_piece(piece, drop_mark=has_prefix) for piece in model.pieces),
            _UNKNOWN_SURFACE,
        ]
        self._spellings = pa.array(
            [*map(_decode_piece, model.pieces), _UNKNOWN_SURFACE, *leading_surfaces],
            pa.binary(),
        )
        space_piece = SPACE_MARK if model.squeezes_spaces else None
        is_skippable = [
            piece.kind == PieceType.CONTROL or piece.text == space_piece
            for piece in model.pieces
        ]
        self._is_silent = np.array([*is_skippable, False])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._rewrites:
            normalized = map(
                self._transducer.rewrite, texts.cast(pa.string()).to_pylist()
            )
            texts = pa.array(normalized, pa.binary())
        data = np.frombuffer(_TEXT_START.join([b"", *texts.to_pylist()]), np.uint8)
        is_text_start = data == _TEXT_START[0]
        is_word_start = is_text_start.copy()
        if self._by_word:
            # Consecutive spaces or space markers may form a single piece, so do not split them.
            is_blank = (
                is_text_start | (data == ord(" ")) | (data == SPACE_MARK.encode()[-1])
            )
            is_word_start[1:] |= (data[1:] == ord(" ")) & ~is_blank[:-1]
        starts = np.flatnonzero(is_word_start)
        return self._cache.encode(
            split_buffer(data, starts), np.flatnonzero(is_text_start[starts])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        surface_idx = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        # Use the leading forms (second half of the table) through each text's first content piece.
        starts = offsets[:-1]
        content_idx = np.append(
            np.flatnonzero(~self._is_silent[surface_idx]), len(surface_idx)
        )
        ends = np.minimum(
            content_idx[np.searchsorted(content_idx, starts)] + 1, offsets[1:]
        )
        surface_idx[ranges(starts, ends - starts)] += len(self._spellings) // 2
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(surface_idx), mask=ids.is_null()
        )
        return pc.binary_join(pieces, b"")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encode = self._transducer.encode_part
        ids = [
            encode(
                word.lstrip(_TEXT_START).decode(), at_start=word.startswith(_TEXT_START)
            )
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _decode_piece(piece: Piece, drop_mark: bool = False) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([piece.byte])
    special_surfaces = {PieceType.CONTROL: b"", PieceType.UNKNOWN: _UNKNOWN_SURFACE}
    text = piece.text.removeprefix(SPACE_MARK) if drop_mark else piece.text
    return special_surfaces.get(piece.kind, text.replace(SPACE_MARK, " ").encode())


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> _Codec:
    return _Codec(content)
