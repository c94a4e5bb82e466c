"""The token file format. A file is a sequence of frames, each containing complete documents::

    header     "CTK1", vocabulary size, tokens per block, document count, block count
    documents  per document: doc_id, null flag, token count
    blocks     per block: compressed size in bytes, CRC-32 of its token ids
    checksum   CRC-32 of all the above
    payload    the range-coded blocks; the last one is zero-padded before encoding

Numbers are little-endian, and token ids are checksummed as unsigned 32-bit integers.
"""

import struct
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from campustally.llm.range_coder import decode_blocks, encode_blocks
from campustally.llm.tokens import ID_TYPE

Document = tuple[int | None, bytes]

_MAGIC = b"CTK1"
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("ids", "<u4")])
_BLOCK_DTYPE = np.dtype([("size", "<u4"), ("crc", "<u4")])
_BLOCKS_PER_BATCH = 4096


class CorruptFrameError(ValueError):
    """Raised when a frame is malformed, truncated or fails checksum validation."""


def encode_frame(
    documents: Sequence[Document], vocabulary_size: int, block_size: int
) -> bytes:
    """Encode ``documents`` as one frame. They must contain at least one token in total."""
    doc_table = [
        (doc_id or 0, doc_id is None, len(ids) // ID_TYPE.itemsize)
        for doc_id, ids in documents
    ]
    total_tokens = sum(n_tokens for *_, n_tokens in doc_table)
    block_size = min(block_size, total_tokens)
    padding = bytes(-total_tokens % block_size * ID_TYPE.itemsize)
    stream = np.frombuffer(b"".join([*(ids for _, ids in documents), padding]), ID_TYPE)
    blocks, encoded_blocks = stream.reshape(-1, block_size), []
    for batch_start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        encoded_blocks += encode_blocks(
            blocks[batch_start : batch_start + _BLOCKS_PER_BATCH], vocabulary_size
        )
    block_table = [
        (len(encoded), zlib.crc32(block))
        for encoded, block in zip(encoded_blocks, blocks)
    ]
    header = _HEADER.pack(
        _MAGIC, vocabulary_size, block_size, len(doc_table), len(block_table)
    )
    header += (
        np.array(doc_table, _DOCUMENT_DTYPE).tobytes()
        + np.array(block_table, _BLOCK_DTYPE).tobytes()
    )
    return b"".join([header, _CHECKSUM.pack(zlib.crc32(header)), *encoded_blocks])


def decode_frame(frame: bytes) -> list[Document]:
    """Decode a frame into its documents, validating every checksum."""
    if len(frame) < _HEADER.size or not frame.startswith(_MAGIC):
        raise CorruptFrameError("no frame starts here")
    _, vocabulary_size, block_size, document_count, block_count = _HEADER.unpack_from(
        frame
    )
    block_table_start = _HEADER.size + document_count * _DOCUMENT_DTYPE.itemsize
    header_end = block_table_start + block_count * _BLOCK_DTYPE.itemsize
    if not frame.startswith(_CHECKSUM.pack(zlib.crc32(frame[:header_end])), header_end):
        raise CorruptFrameError("the frame's header does not match its checksum")
    doc_table = np.frombuffer(frame, _DOCUMENT_DTYPE, document_count, _HEADER.size)
    block_table = np.frombuffer(frame, _BLOCK_DTYPE, block_count, block_table_start)
    offsets = np.cumsum([header_end + _CHECKSUM.size, *block_table["size"].tolist()])
    if offsets[-1] != len(frame):
        raise CorruptFrameError(
            f"the frame has {len(frame)} bytes instead of {offsets[-1]}"
        )

    encoded_blocks = [frame[start:end] for start, end in pairwise(offsets)]
    blocks = np.empty((block_count, block_size), ID_TYPE)
    for batch_start in range(0, block_count, _BLOCKS_PER_BATCH):
        part = slice(batch_start, batch_start + _BLOCKS_PER_BATCH)
        blocks[part] = decode_blocks(encoded_blocks[part], block_size, vocabulary_size)
    for block_idx, (block, crc) in enumerate(zip(blocks, block_table["crc"])):
        if zlib.crc32(block) != crc:
            raise CorruptFrameError(f"block {block_idx} does not match its checksum")
    ids = blocks.ravel()
    ends = np.cumsum(doc_table["ids"]).tolist()
    return [
        (None if is_null else doc_id, ids[end - n_tokens : end].tobytes())
        for (doc_id, is_null, n_tokens), end in zip(doc_table.tolist(), ends)
    ]
