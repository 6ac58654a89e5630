"""Vectorized range coders, where each NumPy operation advances all lanes at once.

Each lane is a standard range coder with a 64-bit range, renormalized 32 bits at a time. A symbol
is given as its cumulative frequency interval [`start`, `end`) within a `total` below 2 ** 30.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyspark.llm.kernels.arrays import lengths_to_bounds

_WORD_BITS = np.uint64(32)
_MIN_RANGE = np.uint64(1 << 32)
_MAX_RANGE = np.uint64((1 << 64) - 1)

# Reserve buffer space for this many symbols at a time. Each emits at most one word, usually far less.
_SYMBOLS_AHEAD = 256


class RangeEncoders:
    def __init__(self, lanes: int):
        self._lanes, self._symbols = lanes, 0
        self._low = np.zeros(lanes, dtype=np.uint64)
        self._range = np.full(lanes, _MAX_RANGE)
        self._carry = np.zeros(lanes, dtype=bool)
        # Word k of a lane is stored at k * lanes + lane. Carry propagation is deferred to `output`.
        self._next = np.arange(lanes)
        self._words = np.zeros(0, dtype=np.uint32)
        self._carries = np.zeros(0, dtype=bool)

    def encode(self, start: np.ndarray, end: np.ndarray, total: np.ndarray) -> None:
        if self._symbols % _SYMBOLS_AHEAD == 0:
            capacity = int(self._next.max()) + _SYMBOLS_AHEAD * self._lanes
            self._words.resize(capacity, refcheck=False)
            self._carries.resize(capacity, refcheck=False)
        self._symbols += 1

        unit = self._range // total.view(np.uint64)
        low = self._low + unit * start.view(np.uint64)
        width = unit * (end - start).view(np.uint64)
        self._carry |= low < self._low
        self._low, self._range = low, width

        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        idx = self._next[renorm_lanes]
        renorm_low = low[renorm_lanes]
        self._words[idx], self._carries[idx] = (
            renorm_low >> _WORD_BITS,
            self._carry[renorm_lanes],
        )
        self._next[renorm_lanes], self._carry[renorm_lanes] = idx + self._lanes, False
        low[renorm_lanes] = renorm_low << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    def output(self, lane: int) -> bytes:
        """Return the encoded bytes for all symbols written to a lane so far."""
        lane_slice = slice(lane, self._next[lane], self._lanes)
        words = self._words[lane_slice].astype(">u4").tobytes()
        carries = (
            np.append(self._carries[lane_slice], self._carry[lane])
            .astype(">u4")
            .tobytes()
        )
        code_value = int.from_bytes(words, "big") + int.from_bytes(carries, "big")
        return code_value.to_bytes(len(words), "big") + int(self._low[lane]).to_bytes(
            8, "big"
        )


class RangeDecoders:
    """Vectorized range decoders. An exhausted lane returns arbitrary values below the total."""

    def __init__(self, payloads: Sequence[bytes]):
        self._words = np.frombuffer(b"".join(payloads), dtype=">u4").astype(np.uint32)
        starts = lengths_to_bounds([len(payload) // 4 for payload in payloads])[:-1]
        self._offset = (
            self._words[starts].astype(np.uint64) << _WORD_BITS
            | self._words[starts + 1]
        )
        self._range = self._unit = np.full(len(payloads), _MAX_RANGE)
        self._next = starts + 2

    def point(self, total: np.ndarray) -> np.ndarray:
        """Return a cumulative frequency target within the interval of each lane's next symbol."""
        total = total.view(np.uint64)
        self._unit = self._range // total
        return np.minimum(self._offset // self._unit, total - np.uint64(1)).view(
            np.int64
        )

    def consume(self, start: np.ndarray, end: np.ndarray) -> None:
        self._offset -= self._unit * start.view(np.uint64)
        self._range = self._unit * (end - start).view(np.uint64)

        (renorm_lanes,) = (self._range < _MIN_RANGE).nonzero()
        idx = self._next[renorm_lanes]
        self._offset[renorm_lanes] = self._offset[
            renorm_lanes
        ] << _WORD_BITS | self._words.take(idx, mode="clip")
        self._range[renorm_lanes] <<= _WORD_BITS
        self._next[renorm_lanes] = idx + 1
