"""Compress blocks of token ids with arithmetic coding and an adaptive context-mixing model.

* Order 0 assigns each id a probability proportional to its frequency in the block so far.
* Order 1 predicts the id that most recently followed the previous id.
* Order 2 predicts the id that most recently followed the previous two ids.

The probability of an id is the weighted sum of the three. Weights are learned from each order's
hit rate, separately for each mixer state: whether orders 1 and 2 agree, and whether each of the
last two order-2 predictions was correct. In a repeated passage, order 2 gets nearly all the weight.

The model is reset for every block, so blocks can be decoded independently. An encoded block holds
the id count, the CRC-32 of the ids, the alphabet's size in bytes, the alphabet (the distinct ids)
and the range-coded payload.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from tallyspark.llm.kernels.arrays import lengths_to_bounds
from tallyspark.llm.kernels.range_coder import RangeDecoders, RangeEncoders

ID_TYPE = np.dtype("<u4")

# Together, these three constants keep frequency totals below the range coder's limit of 2 ** 30.
MAX_BLOCK_IDS = 1 << 15
_COUNT_BITS = 4
_MAX_ODDS = 255

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CONTEXT_SLOTS = 1 << 12
_CONTEXT_MASK = np.uint16(_CONTEXT_SLOTS - 1)
_CONTEXT_FACTOR = np.uint16(2533)

# An event is encoded as mixer state (situation) * 4 + outcome. Bits, least significant first:
# order-1 hit, order-2 hit, order-2 hit one step ago, order-2 hit two steps ago, both orders agree.
_SITUATIONS, _OUTCOMES = 8, 4
_STREAK_BITS = np.uint8(0b01100)
_AGREEMENT_BIT = np.uint8(0b10000)
_ADJACENT_OFFSETS = np.array([[0], [1]], dtype=np.uint16)
_STEPS_PER_TRANSPOSE = 256


class _MixtureModel:
    """Vectorized context-mixing models, one lane per block. Symbols are alphabet indices.

    Each symbol has a cumulative frequency interval proportional to its count, and a predicted
    symbol's interval is extended by the weight of the predicting order. Predictions are updated at
    every step; counts and weights each time the block grows by about 50%. `symbols` has one row per
    block, and `settle` flushes the observed symbols into it.
    """

    def __init__(self, alphabet_sizes: np.ndarray, symbols: np.ndarray):
        lanes = np.arange(len(alphabet_sizes))
        self._width = int(alphabet_sizes.max()) + 1
        self._symbol_base = lanes * self._width
        self._context_base = lanes * _CONTEXT_SLOTS
        self._event_base = lanes * _SITUATIONS * _OUTCOMES
        self._counts = (np.arange(self._width) < alphabet_sizes[:, None]).astype(
            np.int32
        )
        self._tallies = np.zeros((len(lanes) * _SITUATIONS, _OUTCOMES), dtype=np.int64)
        self._after_one = np.zeros(self._counts.size, dtype=np.uint16)
        self._after_two = np.zeros(len(lanes) * _CONTEXT_SLOTS, dtype=np.uint16)
        self._previous = np.zeros(len(lanes), dtype=np.uint16)
        self._one, self._two = self._symbol_base, self._context_base
        self._streak = np.zeros(len(lanes), dtype=np.uint8)
        self._symbols = symbols
        self._latest = np.zeros((_STEPS_PER_TRANSPOSE, len(lanes)), dtype=np.uint16)
        self._events = np.zeros(self._latest.shape, dtype=np.uint8)
        self._step = self._settled = self._counted = self._next_refresh = 0

    def predict(self) -> np.ndarray:
        """Predict the next symbols and return each lane's total frequency."""
        if self._step == self._next_refresh:
            self._refresh()
        elif self._step - self._settled == len(self._latest):
            self.settle()
        self._first, self._second = self._after_one.take(
            self._one
        ), self._after_two.take(self._two)
        orders_agree = (self._first == self._second).view(np.uint8)
        self._situation = self._streak + orders_agree * _AGREEMENT_BIT
        self._row = self._event_base + self._situation
        return self._totals[_OUTCOMES - 1 :].take(self._row)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Map cumulative frequency targets to symbols.

        Both prediction weights are subtracted before the lookup, starting with the lower symbol's.
        """
        if self._line is None:
            alphabets = np.tile(
                np.arange(self._width, dtype=np.uint16), len(self._counts)
            )
            self._line = alphabets.repeat(self._counts.ravel())
        order2_is_lower = (self._second < self._first).astype(np.int64)
        lower = self._row + order2_is_lower
        upper = self._row - order2_is_lower
        weights = self._weights[1:].take(lower), self._weights[1:].take(upper + 1)
        for select, weight in zip((np.minimum, np.maximum), weights):
            start = self._starts.take(
                self._symbol_base + select(self._first, self._second)
            )
            targets = np.minimum(targets, np.maximum(targets - weight, start))
        return self._line.take(self._line_base + (targets >> _COUNT_BITS))

    def observe(self, symbols: np.ndarray) -> np.ndarray:
        """Update the model with `symbols` and return their cumulative frequency intervals."""
        edges = symbols + _ADJACENT_OFFSETS
        past_order2 = (self._second < edges).view(np.uint8)
        flags = (self._first < edges).view(np.uint8) + past_order2 + past_order2
        idx = self._symbol_base + edges.astype(np.int64)
        interval = self._weights.take(
            self._row + flags.astype(np.int64)
        ) + self._starts.take(idx)

        row = self._step - self._settled
        self._after_one[self._one] = self._after_two[self._two] = self._latest[row] = (
            symbols
        )
        event = np.add(self._situation, flags[1] - flags[0], out=self._events[row])
        self._streak = (event + event) & _STREAK_BITS
        context = (self._previous * _CONTEXT_FACTOR + symbols) & _CONTEXT_MASK
        self._one, self._two, self._previous = (
            idx[0],
            self._context_base + context,
            symbols,
        )
        self._step += 1
        return interval

    def settle(self) -> None:
        """Flush buffered symbols to their blocks' rows and update the event counts."""
        steps = self._step - self._settled
        self._symbols[:, self._settled : self._step] = self._latest[:steps].T
        events = (self._event_base + self._events[:steps]).ravel()
        self._tallies += np.bincount(events, minlength=self._tallies.size).reshape(
            -1, _OUTCOMES
        )
        self._settled = self._step

    def _refresh(self) -> None:
        self.settle()
        self._line = self._starts = None
        for counts, new_symbols in zip(
            self._counts, self._symbols[:, self._counted : self._step]
        ):
            counts += np.bincount(new_symbols, minlength=self._width)
        self._counted, self._next_refresh = self._step, self._step * 3 // 2 + 64

        cum_counts = np.cumsum(self._counts, axis=1, dtype=np.int32)
        totals = cum_counts[:, -1].astype(np.int64)
        cum_counts -= self._counts
        cum_counts <<= _COUNT_BITS
        self._starts, self._line_base = (
            cum_counts.ravel(),
            lengths_to_bounds(totals)[:-1],
        )
        self._reweigh(totals)

    def _reweigh(self, totals: np.ndarray) -> None:
        """Weight orders 1 and 2 by their hits, minus the chance hits expected under order 0."""
        sum_squares = np.einsum("ij,ij->i", self._counts, self._counts, dtype=np.int64)
        totals = totals.repeat(_SITUATIONS)
        sum_squares = sum_squares.repeat(_SITUATIONS)
        misses = self._tallies[:, 0]
        hits = self._tallies[:, 1:].T
        chance_hits = misses * sum_squares // (totals * totals - sum_squares + 1)
        order1_only, order2_only, both = np.maximum(hits - chance_hits, 0)
        scores = np.stack([2 * order1_only + both, 2 * order2_only + both])
        order0_score = 2 * self._tallies.sum(axis=1) - scores.sum(axis=0) + 4

        base_total = totals << _COUNT_BITS
        weights = np.minimum(
            base_total * scores // order0_score, base_total * _MAX_ODDS
        )
        # Indexed by event: the total weight of the orders whose bits are set.
        self._weights = np.column_stack(
            [0 * base_total, *weights, weights.sum(axis=0)]
        ).ravel()
        self._totals = self._weights + base_total.repeat(_OUTCOMES)


class BlockGroup:
    """A buffer of up to `lanes` blocks to encode as one batch, using two bytes per id."""

    def __init__(self, lanes: int, max_length: int):
        self._symbols = np.empty((lanes, max_length), dtype=np.uint16)
        self._blocks: list[tuple[int, int, bytes]] = []

    def __len__(self) -> int:
        return len(self._blocks)

    def add(self, ids: np.ndarray) -> None:
        symbols = self._symbols[len(self)]
        alphabet, symbols[: len(ids)] = _dictionary_encode(ids)
        symbols[len(ids) :] = 0
        packed = _pack_alphabet(alphabet)
        header = struct.pack(
            _HEADER_FORMAT, len(ids), zlib.crc32(ids.astype(ID_TYPE)), len(packed)
        )
        self._blocks.append((len(ids), len(alphabet), header + packed))

    def encode(self) -> list[bytes]:
        """Compress the buffered blocks and clear the group."""
        lengths, alphabet_sizes, encoded = map(list, zip(*self._blocks))
        self._blocks, steps, lanes_by_length = [], max(lengths), defaultdict(list)
        for lane, length in enumerate(lengths):
            lanes_by_length[length].append(lane)

        symbols = self._symbols[: len(lengths), :steps]
        model = _MixtureModel(np.array(alphabet_sizes), symbols)
        encoders = RangeEncoders(len(lengths))
        chunks = np.split(
            symbols, range(_STEPS_PER_TRANSPOSE, steps, _STEPS_PER_TRANSPOSE), axis=1
        )
        columns = chain.from_iterable(chunk.T.copy() for chunk in chunks)
        for step, column in enumerate(columns, start=1):
            total = model.predict()
            encoders.encode(*model.observe(column), total)
            for lane in lanes_by_length.get(step, ()):
                encoded[lane] += encoders.output(lane)
        return encoded


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to `MAX_BLOCK_IDS` ids. A block's output depends only on its own ids."""
    group = BlockGroup(len(blocks), max(map(len, blocks)))
    for ids in blocks:
        group.add(ids)
    return group.encode()


def decode_blocks(encoded: Iterable[bytes]) -> list[np.ndarray]:
    """Return the ids of each block. Raises `ValueError` on a checksum mismatch."""
    return list(iter_decoded_blocks(encoded))


def iter_decoded_blocks(encoded: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield each block's ids. Blocks are decoded as one batch and buffered at two bytes per id."""
    lengths, checksums, alphabets, payloads = zip(*map(_parse_block, encoded))
    symbols = _decode_symbols(
        payloads, np.array(list(map(len, alphabets))), max(lengths)
    )
    for length, checksum, alphabet, indices in zip(
        lengths, checksums, alphabets, symbols
    ):
        ids = alphabet.take(indices[:length])
        if zlib.crc32(ids) != checksum:
            raise ValueError("a block of token ids is damaged")
        yield ids


def _decode_symbols(
    payloads: Sequence[bytes], alphabet_sizes: np.ndarray, steps: int
) -> np.ndarray:
    symbols = np.empty((len(payloads), steps), dtype=np.uint16)
    model = _MixtureModel(alphabet_sizes, symbols)
    decoders = RangeDecoders(payloads)
    for _ in range(steps):
        column = model.symbols_at(decoders.point(model.predict()))
        decoders.consume(*model.observe(column))
    model.settle()
    return symbols


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each input id's index into them."""
    is_present = np.zeros(int(ids.max()) + 1, dtype=bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    index_by_id = np.empty(len(is_present), dtype=np.uint16)
    index_by_id[alphabet] = np.arange(len(alphabet))
    return alphabet, index_by_id.take(ids)


def _pack_alphabet(alphabet: np.ndarray) -> bytes:
    """Delta-encode and compress the ids, low bytes first so the high bytes form runs of zeros."""
    deltas = np.diff(alphabet, prepend=0).astype(ID_TYPE)
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    try:
        length, checksum, alphabet_bytes = struct.unpack_from(_HEADER_FORMAT, block)
        payload_start = _HEADER_BYTES + alphabet_bytes
        planes = np.frombuffer(
            zlib.decompress(block[_HEADER_BYTES:payload_start]), dtype=np.uint8
        )
    except (struct.error, zlib.error) as error:
        raise ValueError("a block of token ids is damaged") from error
    payload = block[payload_start:]
    if not 0 < length <= MAX_BLOCK_IDS or len(payload) < 8 or len(payload) % 4:
        raise ValueError("a block of token ids is damaged")
    deltas = planes.reshape(4, -1).T.copy().view(ID_TYPE)
    return length, checksum, np.cumsum(deltas, dtype=ID_TYPE), payload
