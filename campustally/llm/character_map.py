"""SentencePiece normalisation rules, such as NFKC or case folding, compiled to a transducer."""

from functools import lru_cache

import numpy as np

# Bit fields of a 32-bit unit in the double-array trie that stores the rules in a model file.
_LABEL_MASK = 1 << 31 | 0xFF
_HAS_LEAF_BIT = 1 << 8
_WIDE_OFFSET_BIT = 1 << 9
_OFFSET_SHIFT = 10
_VALUE_MASK = (1 << 31) - 1

_BYTES = np.arange(1, 256)
_WORD_CACHE_SIZE = 1 << 16
_MAX_CACHED_WORD_LENGTH = 64


class CharacterMap:
    """Normalises UTF-8 from left to right, applying the longest matching rule at each position.

    Each arc maps an input byte to the next state, and has a replacement if a rule ends there.
    """

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4)
        replacements = charsmap[4 + trie_bytes :]
        self._start = _decode_offset(int(units[0]))
        self._arcs: dict[int, dict[int, tuple[int, bytes | None]]] = {}
        stack = [self._start]
        while stack:
            if (state := stack.pop()) not in self._arcs:
                self._arcs[state] = _get_outgoing_arcs(state, units, replacements)
                stack.extend(target for target, _ in self._arcs[state].values())
        self._reads_spaces = any(ord(" ") in arcs for arcs in self._arcs.values())
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._transduce)

    def rewrite(self, text: bytes) -> bytes:
        if self._reads_spaces:
            return self._transduce(text)
        return b" ".join(
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._transduce(word)
            )
            for word in text.split(b" ")
        )

    def _transduce(self, text: bytes) -> bytes:
        output, start = bytearray(), 0
        while start < len(text):
            emitted = text[start : start + 1]
            next_start = start + 1
            state, end = self._start, start
            while end < len(text) and (arc := self._arcs[state].get(text[end])):
                (state, replacement), end = arc, end + 1
                if replacement is not None:
                    emitted, next_start = replacement, end
            output += emitted
            start = next_start
        return bytes(output)


def _get_outgoing_arcs(
    state: int, units: np.ndarray, replacements: bytes
) -> dict[int, tuple[int, bytes | None]]:
    arcs = {}
    for byte in _BYTES[units[state ^ _BYTES] & _LABEL_MASK == _BYTES].tolist():
        unit = int(units[state ^ byte])
        target = state ^ byte ^ _decode_offset(unit)
        replacement = None
        if unit & _HAS_LEAF_BIT:
            start = int(units[target]) & _VALUE_MASK
            replacement = replacements[start : replacements.index(0, start)]
        arcs[byte] = target, replacement
    return arcs


def _decode_offset(unit: int) -> int:
    return unit >> _OFFSET_SHIFT << (8 if unit & _WIDE_OFFSET_BIT else 0)
