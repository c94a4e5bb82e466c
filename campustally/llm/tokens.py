"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from campustally.llm.tasks import slice_by_size
from campustally.llm.texts import WHITESPACE_TO_SPACE, TextBatch, split_buffer
from campustally.llm.word_cache import TEXT_BYTES_PER_CALL, WordCache
from campustally.sources.folders import Folder

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = b" One,  TWO's\t3.5\n(four)\r\nfive.\vsix\fe.g.,x... "
_SEPARATOR = b" ^ "


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from local disk, falling back to the cluster file system."""
    if os.path.isfile(path):
        return Path(path).read_bytes()
    folder, _, filename = path.rpartition("/")
    return Folder(spark, folder).read_bytes(filename)


class DocumentEncoder:
    """Tokenizes documents in Spark tasks. The vocabulary is parsed once per worker."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, eos_id: int):
        definition = read_vocabulary(spark, tokenizer_path)
        max_token_id = max(Tokenizer.from_buffer(definition).get_vocab().values())
        self.vocabulary_size = max(max_token_id, eos_id) + 1
        self._definition = spark.sparkContext.broadcast(definition)
        self._end = np.array([eos_id], ID_TYPE).tobytes()

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each ``doc_id`` with its tokenized UTF-8 ``text`` and EOS, as ``ID_TYPE`` bytes."""
        encoder = _get_text_encoder(self._definition.value)
        for batch in batches:
            for part in slice_by_size(batch["text"], TEXT_BYTES_PER_CALL):
                ids = encoder.encode(batch["text"][part])
                flat_ids = ids.values.to_numpy()
                offsets = ids.offsets.to_pylist()
                doc_ids = batch["doc_id"][part].to_pylist()
                for doc_id, start, end in zip(doc_ids, offsets, offsets[1:]):
                    yield doc_id, flat_ids[start:end].astype(
                        ID_TYPE
                    ).tobytes() + self._end


class _TextEncoder:
    """Encodes with a word cache if the tokenizer supports it, otherwise one text at a time.

    The cache requires a tokenizer that drops whitespace, is case-insensitive and splits words at
    commas and periods. Support is detected by encoding a probe text both ways.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._separator_ids = self._ids_of(_SEPARATOR)
        self._cache = WordCache(self._encode_words)
        probe_texts = pa.array([_PROBE_TEXT, *self._added])
        can_cache = self._by_word(probe_texts) == self._by_text(probe_texts)
        self.encode = self._by_word if can_cache else self._by_text

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.int32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        batch = TextBatch(texts)
        normalised = batch.buffer.translate(WHITESPACE_TO_SPACE.lower())
        # Preserve case if a special token may be present, as they are matched before lowercasing.
        if any(
            token[:1].lower() in normalised and token.lower() in normalised
            for token in self._added
        ):
            normalised = batch.buffer.translate(WHITESPACE_TO_SPACE)
        data = np.frombuffer(normalised, np.uint8)
        is_boundary = (data == ord(".")) | (data == ord(","))
        is_boundary[1:] &= data[:-1] - ord("a") <= ord("z") - ord("a")
        starts = np.flatnonzero(is_boundary | (data == ord(" ")))
        first_words = np.searchsorted(starts, batch.starts - 1)
        return self._cache.encode(split_buffer(data, starts), first_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode ``words`` as one text joined by a rare separator, cutting the cost by a third."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _SEPARATOR
        )
        ids = self._ids_of(joined[0].as_py() + _SEPARATOR)
        separator_idx = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(separator_idx) != len(words):
            return self._by_text(words)
        offsets = pa.array(
            np.append(0, separator_idx - np.arange(len(separator_idx))), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))

    def _ids_of(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


@lru_cache(maxsize=1)
def _get_text_encoder(definition: bytes) -> _TextEncoder:
    return _TextEncoder(definition)
