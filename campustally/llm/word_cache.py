"""Word-level tokenisation cache, so that a worker encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each call scans the whole cache, so batch about this many bytes of text to amortise the cost.
TEXT_BYTES_PER_CALL = 8 << 20

_CAPACITY_BYTES = 64 << 20
_MAX_CHUNKS = 1024
_WORDS_PER_ENCODING = 512


class WordCache:
    """Cache of the token ids that ``encode`` returns for each word, with a fixed byte capacity."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.chunked_array([], pa.binary())
        self._ids = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        """Return token ids per text, given a flat array of words and each text's start offset."""
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids_by_word.offsets.take(np.append(text_offsets, len(words)))
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, distinct_words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        ids = self._ids.filter(positions.is_valid()).combine_chunks()
        if len(cache_misses):
            ids = pa.concat_arrays(
                [ids, self._remember(distinct_words.take(cache_misses))]
            )
        return ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _remember(self, words: pa.Array) -> pa.ListArray:
        """Encode new words and append them as a new chunk to avoid copying the cache."""
        starts = range(0, len(words), _WORDS_PER_ENCODING)
        ids = pa.concat_arrays(
            self._encode(words.slice(i, _WORDS_PER_ENCODING)) for i in starts
        )
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            self._words.nbytes + self._ids.nbytes > _CAPACITY_BYTES
            or self._is_scattered()
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _is_scattered(self) -> bool:
        return self._words.num_chunks > _MAX_CHUNKS
