"""Parse a SentencePiece model from its protobuf file format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Field numbers and values from the public sentencepiece_model.proto.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary in token id order, and the normalisation applied before tokenisation."""

    pieces: list[Piece]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE or unigram model, rejecting any whose token ids cannot be reproduced exactly."""
    fields = list(_iter_fields(content))
    trainer, normaliser, denormaliser = (
        dict(_iter_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [
        _parse_piece(dict(_iter_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported_features = {
        "is neither BPE nor unigram": model_type not in (_UNIGRAM, _BPE),
        "rewrites decoded text": denormaliser.get(_CHARACTER_MAP),
        "marks the ends of words": trainer.get(_SPACE_AS_SUFFIX),
        "leaves spaces unmarked": not normaliser.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if reasons := [
        reason for reason, applies in unsupported_features.items() if applies
    ]:
        raise ValueError(f"unsupported SentencePiece model: it {' and '.join(reasons)}")
    options = (
        bool(normaliser.get(field_number, True))
        for field_number in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
    )
    return PieceModel(
        pieces, model_type == _BPE, normaliser.get(_CHARACTER_MAP, b""), *options
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _SIZED):
            value, offset = _read_varint(message, offset)
        else:
            value = {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
        if wire_type != _VARINT:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
