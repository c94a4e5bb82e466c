"""A SentencePiece model compiled to weighted finite-state transducers.

A text's token ids are the output of the shortest path, in the tropical semiring, through the
composition of the text with four transducers:

- the *character map*, which applies the model's rewrite rules, if it has any;
- the *normaliser*, which escapes spaces and may add a leading one or drop extra ones;
- the *lexicon*, a trie that matches a piece, emits its id and returns to its root. For an
  out-of-vocabulary character it emits the ids of the character's bytes. Without byte fallback, a
  run of such characters becomes one unknown id;
- the *grammar*, which scores a sequence of pieces. In a unigram model each costs its negative log
  probability. The scores of a BPE model are only merge ranks, but a sequence is a valid BPE
  tokenisation if and only if every adjacent pair, re-encoded in isolation, yields the same pair
  (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). Such a
  transition costs 0 and any other costs infinity, which leaves one path.

The composition is built lazily: states are created only as the search reaches them.
"""

import math
from functools import lru_cache
from itertools import pairwise

from campustally.llm.character_map import CharacterMap
from campustally.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"

_AT_START, _IN_TEXT, _IN_GAP = range(3)
_ARC_CACHE_SIZE = 1 << 18


class PieceTransducer:
    def __init__(self, model: PieceModel):
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._dropped_at_end = f" {SPACE_MARK}" if model.squeezes_spaces else ""
        self._normaliser = _compile_normaliser(model)
        self._unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )
        self._arcs: list[dict[str, int]] = [{}]
        self._spelled: list[str | None] = [None]
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        for token_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.NORMAL:
                self._add_piece(piece.text, token_id, -piece.score)
            elif piece.kind == PieceType.BYTE:
                self._byte_ids[piece.byte] = token_id
        # SentencePiece makes an unknown character cost 10 more than the rarest piece.
        self._fallback_cost = max(self._costs.values()) + 10
        self._weight = (
            lru_cache(_ARC_CACHE_SIZE)(self._bpe_step) if model.is_bpe else self._step
        )

    def encode(self, text: str) -> list[int]:
        """Encode a complete text as token ids."""
        return self.encode_part(self.rewrite(text), at_start=True)

    def rewrite(self, text: str) -> str:
        """Apply the steps that need the complete text: rewrite rules and trailing space removal."""
        if self._character_map:
            text = self._character_map.rewrite(text.encode()).decode()
        return text.rstrip(self._dropped_at_end)

    def encode_part(self, text: str, at_start: bool) -> list[int]:
        """Encode a rewritten text's first chunk, or a chunk starting at the space after a word."""
        symbols = self._normalise(text, _AT_START if at_start else _IN_TEXT)
        ids = []
        for piece in self._shortest_path(symbols):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def _add_piece(self, text: str, token_id: int, cost: float) -> None:
        state = 0
        for symbol in text:
            state = self._arcs[state].setdefault(symbol, len(self._arcs))
            if state == len(self._arcs):
                self._arcs.append({})
                self._spelled.append(None)
        self._spelled[state], self._ids[text], self._costs[text] = text, token_id, cost

    def _normalise(self, text: str, state: int) -> str:
        output = []
        for symbol in text:
            is_space = symbol == " "
            inserted, state = self._normaliser[state][is_space]
            output.append(inserted if is_space else inserted + symbol)
        return "".join(output)

    def _shortest_path(self, symbols: str) -> list[str]:
        """Relax the arcs of the composed transducer in input order, then backtrack.

        One state per position is enough: a unigram grammar has only one state, and in a BPE grammar
        every prefix has just one path of finite weight.
        """
        arcs = self._arcs
        piece_by_state = self._spelled
        weight = self._weight
        distance = [0.0] + [math.inf] * len(symbols)
        last_piece = [""] * len(distance)
        for start, symbol in enumerate(symbols):
            prefix_cost = distance[start]
            previous = last_piece[start]
            state = 0
            end = start
            if symbol not in self._ids:
                path_cost = prefix_cost + weight(previous, symbol)
                if path_cost < distance[start + 1]:
                    distance[start + 1], last_piece[start + 1] = path_cost, symbol
            while end < len(symbols) and (state := arcs[state].get(symbols[end])):
                end += 1
                if (piece := piece_by_state[state]) and prefix_cost < distance[end]:
                    path_cost = prefix_cost + weight(previous, piece)
                    if path_cost < distance[end]:
                        distance[end], last_piece[end] = path_cost, piece
        path, end = [], len(symbols)
        while end:
            path.append(last_piece[end])
            end -= len(last_piece[end])
        return path[::-1]

    def _step(self, previous: str, piece: str) -> float:
        return self._costs.get(piece, self._fallback_cost)

    def _bpe_step(self, previous: str, piece: str) -> float:
        """Return 0 if BPE merges (best rank, then leftmost) reproduce the pair, else infinity."""
        parts = list(previous + piece)
        get_rank = self._costs.get
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while ranks and (best_rank := min(ranks)) < math.inf:
            merge_index = ranks.index(best_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return (
            0.0 if parts == ([previous, piece] if previous else [piece]) else math.inf
        )


def _compile_normaliser(
    model: PieceModel,
) -> dict[int, tuple[tuple[str, int], tuple[str, int]]]:
    """Map each state to its ``(inserted text, next state)`` for a non-space and for a space."""
    prefix = SPACE_MARK if model.adds_prefix else ""
    if model.squeezes_spaces:
        return {
            _AT_START: ((prefix, _IN_TEXT), ("", _AT_START)),
            _IN_TEXT: (("", _IN_TEXT), ("", _IN_GAP)),
            _IN_GAP: ((SPACE_MARK, _IN_TEXT), ("", _IN_GAP)),
        }
    return {
        _AT_START: ((prefix, _IN_TEXT), (prefix + SPACE_MARK, _IN_TEXT)),
        _IN_TEXT: (("", _IN_TEXT), (SPACE_MARK, _IN_TEXT)),
    }
