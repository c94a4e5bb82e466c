"""Arithmetic coding of token ids under an adaptive mixture of order-0 to order-2 predictions.

Every block starts with an empty model, so it can be decoded independently. This also allows coding
to be vectorized across blocks: each block is a *lane* of the arrays below, and one step codes one
id per lane. Only integer arithmetic is used, so the output is identical on every platform.
"""

from collections.abc import Sequence

import numpy as np

from campustally.llm.arrays import start_offsets

MAX_VOCABULARY_SIZE = 1 << 21
MAX_BLOCK_LENGTH = 1 << 15

# Probabilities are 30-bit fixed-point fractions. A lane's range starts at 2 ** 62 and is
# renormalized by one 32-bit word whenever it drops to 2 ** 30 or less.
_FRACTION_BITS = 30
_WORD_BITS = 32
_RANGE_BITS = _FRACTION_BITS + _WORD_BITS

# Four 16-bit mixture weights are packed into one integer. Each step decays them by 1/32 and rewards
# the component that predicted the id, so none reaches zero and their sum stays below 2 ** 13.
_WEIGHT_BITS = 13
_DECAY_BITS = 5
_PACKED_ONES = 0x0001_0001_0001_0001
_DECAY_MASK = (0xFFFF >> _DECAY_BITS) * _PACKED_ONES
_REWARD = 252
_INITIAL_WEIGHTS = 2016 * _PACKED_ONES
_ORDER_0, _ORDER_1, _ORDER_2, _NEW_ID = range(4)
_CONFIDENCE_STATES = 8

# Indexed by bit flags: order-1 hit (1), order-2 hit (2), new id (4).
_REWARDS = _REWARD << 16 * np.array([_ORDER_0, _ORDER_1, _ORDER_2, _ORDER_2, _NEW_ID])

_FIRST_RECOUNT = 32
_PAIR_HASH_FACTOR = 2531
_TRANSPOSE_STRIP_SIZE = 128


def encode_blocks(blocks: np.ndarray, vocabulary_size: int) -> list[bytes]:
    """Encode each row of ``blocks`` as bytes. All ids must be below ``vocabulary_size``."""
    num_lanes, length = blocks.shape
    model = _MixtureModel(num_lanes, length, vocabulary_size)
    symbols, new_ids = _assign_symbols(blocks, vocabulary_size)
    low, range_size = np.zeros(num_lanes, np.int64), np.full(
        num_lanes, 1 << _RANGE_BITS
    )
    words = np.empty(length * num_lanes, np.int64)
    cursor = np.arange(num_lanes)
    for symbol, new_id in zip(symbols, new_ids):
        model.predict()
        start, size = model.code(symbol)
        start += model.new_id_size * new_id
        range_size >>= _FRACTION_BITS
        low += range_size * start
        range_size *= size

        (renorm_lanes,) = (range_size <= 1 << _FRACTION_BITS).nonzero()
        renorm_low = low.take(renorm_lanes)
        offsets = cursor.take(renorm_lanes)
        words[offsets], cursor[renorm_lanes] = (
            renorm_low >> _FRACTION_BITS,
            offsets + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & (1 << _FRACTION_BITS) - 1) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    counts = cursor // num_lanes
    lane_words = _transpose_blocked(words.reshape(length, num_lanes)[: counts.max()])
    return [
        _flush_lane(row[:count], lane_low)
        for row, count, lane_low in zip(lane_words, counts, low.tolist())
    ]


def decode_blocks(
    encoded_blocks: Sequence[bytes], length: int, vocabulary_size: int
) -> np.ndarray:
    """Decode each block into a row of ``length`` ids. Corrupt input yields wrong ids, not an error."""
    num_lanes = len(encoded_blocks)
    model = _DecoderMixtureModel(num_lanes, length, vocabulary_size)
    words = np.frombuffer(b"".join(encoded_blocks), ">u4").astype(np.uint32)
    cursor = (
        start_offsets(np.array([len(encoded) // 4 for encoded in encoded_blocks])) + 2
    )
    value = words[cursor - 2].astype(np.int64) << _WORD_BITS | words[cursor - 1]
    range_size = np.full(num_lanes, 1 << _RANGE_BITS)
    symbol_to_id = np.zeros((length + 2, num_lanes), np.uint32)
    for _ in range(length):
        model.predict()
        range_size >>= _FRACTION_BITS
        fraction = (value // range_size).astype(np.int32)
        symbol = model.symbol_at(fraction)
        start, size = model.code(symbol)
        (new_lanes,) = model.is_new.nonzero()
        new_id, remainder = np.divmod(
            (fraction - start).take(new_lanes), size.take(new_lanes)
        )
        symbol_to_id[symbol.take(new_lanes), new_lanes], start[new_lanes] = (
            new_id,
            fraction.take(new_lanes) - remainder,
        )
        value -= range_size * start
        range_size *= size

        (renorm_lanes,) = (range_size <= 1 << _FRACTION_BITS).nonzero()
        offsets = cursor.take(renorm_lanes)
        value[renorm_lanes] = value.take(renorm_lanes) << _WORD_BITS | words.take(
            offsets, mode="clip"
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = offsets + 1
    blocks = np.empty((num_lanes, length), np.uint32)
    symbols = _transpose_blocked(model.history)
    for lane, ids in enumerate(_transpose_blocked(symbol_to_id[: symbols.max() + 1])):
        ids.take(symbols[lane], out=blocks[lane], mode="clip")
    return blocks


class _MixtureModel:
    """Per-lane adaptive model. Ids map to *symbols*, numbered from 1 in order of first occurrence.

    A symbol's probability is a weighted sum of four components: its frequency so far (order 0),
    the last successor of the previous symbol (order 1), the last successor of the previous two
    symbols (order 2), and a uniform distribution over all ids, which codes unseen ids. The weights
    track each component's recent accuracy, conditioned on whether order 2 has a prediction, whether
    orders 1 and 2 agree, and whether order 2 was correct on the last step. Frequencies are rebuilt
    whenever the number of coded symbols doubles; symbols first seen since then have a count of one.
    """

    def __init__(self, num_lanes: int, length: int, vocabulary_size: int):
        if not (
            0 < length <= MAX_BLOCK_LENGTH
            and 0 < vocabulary_size <= MAX_VOCABULARY_SIZE
        ):
            raise ValueError(
                f"cannot code blocks of {length} ids below {vocabulary_size}"
            )
        self._vocabulary_size = np.array(vocabulary_size, np.int32)
        self._pair_mask = np.full(
            num_lanes, (1 << (length - 1).bit_length()) - 1, np.uint16
        )
        self._pair_factor = np.full(num_lanes, _PAIR_HASH_FACTOR, np.uint16)
        self._lane = np.arange(num_lanes)
        self._lanes = np.full(num_lanes, num_lanes)
        # One row per symbol and one column per lane keeps frequent symbols in the CPU cache.
        self._after_one, self._after_two = np.zeros(
            (2, (2 * length + 1) * num_lanes), np.uint16
        )
        self._cumulative = np.zeros((length + 2, num_lanes), np.uint16)
        self._counts = np.zeros((1, num_lanes), np.int64)
        self._weights = np.full(num_lanes * _CONFIDENCE_STATES, _INITIAL_WEIGHTS, "<i8")
        self._first_state = np.arange(num_lanes) * _CONFIDENCE_STATES
        self._next_symbol = np.ones(num_lanes, np.uint16)
        self._total = np.ones(num_lanes, np.int32)
        self._previous = np.zeros(num_lanes, np.uint16)
        self._one_context = self._two_context = self._lane
        self._was_right = np.zeros(num_lanes, np.uint8)
        self.history = np.empty((length, num_lanes), np.uint16)
        self._step = self._counted = self._next_recount = 0

    def predict(self) -> None:
        """Split each lane's next-symbol probability mass among the mixture components."""
        if self._step == self._next_recount:
            self._recount()
        self._guess_one = self._after_one.take(self._one_context)
        self._guess_two = self._after_two.take(self._two_context)
        orders_agree = self._guess_one == self._guess_two
        has_prediction = self._guess_two.astype(bool)
        self._state = self._first_state + _pack_bits(
            self._was_right, orders_agree, has_prediction
        )
        self._packed = self._weights.take(self._state)
        weights = self._packed.view("<u2").reshape(-1, 4).T.astype(np.int32, order="C")
        weights <<= _FRACTION_BITS - _WEIGHT_BITS
        self._count_size = weights[_ORDER_0] // self._total
        self._one_size, self._two_size = weights[_ORDER_1], weights[_ORDER_2]
        self.new_id_size = weights[_NEW_ID] // self._vocabulary_size

    def code(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of the symbol's interval, then update the model.

        The intervals of new ids come after those of all known symbols.
        """
        flat_index = self._cells(symbol)
        cum_freq = self._cumulative.take(flat_index)
        order1_hit = self._guess_one == symbol
        order2_hit = self._guess_two == symbol
        self.is_new = symbol == self._next_symbol
        start = self._count_size * cum_freq
        start += self._one_size * (self._guess_one < symbol)
        start += self._two_size * (self._guess_two < symbol)
        size = self._count_size * (
            self._cumulative[1:].take(flat_index) - cum_freq - self.is_new
        )
        size += self._one_size * order1_hit
        size += self._two_size * order2_hit
        size += self.new_id_size * self.is_new

        self._packed -= self._packed >> _DECAY_BITS & _DECAY_MASK
        self._packed += _REWARDS.take(_pack_bits(self.is_new, order2_hit, order1_hit))
        self._weights[self._state], self._was_right = self._packed, order2_hit
        self._remember(symbol, flat_index)
        return start, size

    def _remember(self, symbol: np.ndarray, flat_index: np.ndarray) -> None:
        self._after_one[self._one_context] = self._after_two[self._two_context] = symbol
        pair_hash = self._previous * self._pair_factor + symbol & self._pair_mask
        self._one_context, self._two_context = flat_index, self._cells(pair_hash)
        self.history[self._step] = self._previous = symbol
        self._next_symbol += self.is_new
        self._total += self.is_new
        self._step += 1

    def _recount(self) -> None:
        """Rebuild the order-0 table, reserving rows for symbols added before the next rebuild."""
        self._next_recount = min(max(2 * self._step, _FIRST_RECOUNT), len(self.history))
        num_lanes = len(self._lane)
        num_symbols = int(self._next_symbol.max())
        flat_indices = self._cells(self.history[self._counted : self._step])
        counts = np.bincount(
            flat_indices.ravel(), minlength=num_symbols * num_lanes
        ).reshape(num_symbols, num_lanes)
        counts[: len(self._counts)] += self._counts
        self._counts, self._counted = counts, self._step
        self._cumulative[1 : num_symbols + 1] = np.maximum(counts, 1)
        for row in range(num_symbols):
            self._cumulative[row + 1] += self._cumulative[row]
        self._count_on(self._cumulative, num_symbols)
        self._total[:] = self._step + 1

    def _count_on(self, table: np.ndarray, row: int) -> None:
        """Extend ``table`` from ``row`` in increments of one, the initial count of a new symbol."""
        increments = np.arange(1, self._next_recount - self._step + 1, dtype=np.uint16)
        np.add(
            table[row],
            increments[:, None],
            out=table[row + 1 : row + 1 + len(increments)],
        )

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        flat_indices = rows * self._lanes
        flat_indices += self._lane
        return flat_indices


class _DecoderMixtureModel(_MixtureModel):
    """Decoder model, which adds a lookup table from cumulative order-0 frequency to symbol."""

    def __init__(self, num_lanes: int, length: int, vocabulary_size: int):
        super().__init__(num_lanes, length, vocabulary_size)
        self._symbol_of_unit = np.zeros_like(self._cumulative)
        self._zeros = np.zeros(num_lanes, np.int32)

    def symbol_at(self, fraction: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``fraction``."""
        # Subtracting the order-1 and order-2 probability mass leaves a scaled cumulative frequency.
        order2_first = self._guess_two < self._guess_one
        order1_offset = fraction - self._counted_before(self._guess_one)
        order2_offset = fraction - self._counted_before(self._guess_two)
        remainder = fraction - self._clamp(
            order1_offset - self._two_size * order2_first, self._one_size
        )
        remainder -= self._clamp(
            order2_offset - self._one_size * ~order2_first, self._two_size
        )
        cum_freq = self._clamp(remainder // self._count_size, self._total)
        return self._symbol_of_unit.take(self._cells(cum_freq))

    def _counted_before(self, symbol: np.ndarray) -> np.ndarray:
        return self._count_size * self._cumulative.take(self._cells(symbol))

    def _clamp(self, values: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
        return np.minimum(np.maximum(values, self._zeros), upper_bound)

    def _recount(self) -> None:
        super()._recount()
        sorted_symbols = np.sort(_transpose_blocked(self.history[: self._step]))
        self._symbol_of_unit[1 : self._step + 1] = _transpose_blocked(sorted_symbols)
        self._symbol_of_unit[self._step + 1] = self._next_symbol
        self._count_on(self._symbol_of_unit, self._step + 1)


def _pack_bits(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack three booleans into an integer. Addition is faster than shifting or multiplying."""
    packed = high.view(np.uint8)
    packed = packed + packed + middle.view(np.uint8)
    return packed + packed + low.view(np.uint8)


def _assign_symbols(
    blocks: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (step, lane) arrays: each id's symbol, and the id on first occurrence, else 0."""
    # Pad the rows: a power-of-two stride would cause cache conflicts during the transpose.
    shape = len(blocks), blocks.shape[1] + 32
    symbols = np.empty(shape, np.uint16)[:, :-32]
    new_ids = np.empty(shape, np.int32)[:, :-32]
    steps = np.arange(blocks.shape[1], dtype=np.uint16)
    lookup = np.empty(vocabulary_size, np.uint16)
    for lane, block in enumerate(blocks):
        ids = block.astype(np.int64)
        # The last write wins for duplicate indices, so reversing records each id's first step.
        lookup[ids[::-1].copy()] = steps[::-1].copy()
        is_new = lookup.take(ids) == steps
        distinct_ids = ids.compress(is_new)
        lookup[distinct_ids] = steps[: len(distinct_ids)] + 1
        symbols[lane], new_ids[lane] = lookup.take(ids), block * is_new
    return _transpose_blocked(symbols), _transpose_blocked(new_ids)


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in strips that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_STRIP_SIZE):
        result[:, start : start + _TRANSPOSE_STRIP_SIZE] = matrix[
            start : start + _TRANSPOSE_STRIP_SIZE
        ].T
    return result


def _flush_lane(words: np.ndarray, low: int) -> bytes:
    """Serialize a lane's words and its final ``low``, propagating carries into preceding words."""
    digits = int.from_bytes(words.astype(">u4").tobytes())
    carries = int.from_bytes((words >> _WORD_BITS).astype(">u4").tobytes())
    code_value = (digits + (carries << _WORD_BITS) << _RANGE_BITS) + low
    return code_value.to_bytes(4 * (len(words) + 2))
