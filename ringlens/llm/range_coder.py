"""Context-mixing range coder for token ids.

A block of ids is cut into equal lanes that are coded side by side, one id of
every lane per step, so each step is a handful of numpy operations. All lanes
share the block's model, which starts empty and learns from every coded id:

- order 0: how often each id occurred;
- order 1: the id that last followed the previous one, with its record of hits;
- order 2: the same for the previous two ids.

The three predictions are mixed with weights learnt for each combination of
records, and the mixed distribution drives one range coder per lane. A decoder
repeats the same steps. Blocks are independent and carry a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids are below this.
MAX_ID = 1 << 18
LANES, LEAST_STEPS = 8192, 64

_HEADER = struct.Struct("<IIII")
_TOTAL, _COUNTS, _WEIGHT = 24, 20, 16  # bits: mixed distribution, order 0, weights
_CONTEXTS = 1 << 18
_U = np.uint64
_MASK = _U((1 << 48) - 1)
_LOW = _U(1 << 32)
_LOW_BITS, _DIGIT = _U(32), _U(16)
_RECORD = 3  # longest record of hits, in the two low bits of a guess


class _Model:
    """The shared predictions; `mix` comes before and `learn` after each step.

    Lanes rarely agree, so choices between two arrays are written as arithmetic,
    which is faster here than np.where.
    """

    def __init__(self, lanes: int, size: int):
        self.size = size
        self.seen = np.zeros(size, np.int64)
        self.fresh: list[np.ndarray] = []
        self.steps = 0
        self.guesses = np.zeros(size + _CONTEXTS, np.int32)
        self.hits = np.full((32, 3), 1.0)  # order 1, order 2, neither
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._count()

    def _count(self) -> None:
        for ids in self.fresh:
            self.seen += np.bincount(ids, minlength=self.size)
        self.fresh = []
        share = 1 + self.seen * ((1 << _COUNTS) - self.size) // max(int(self.seen.sum()), 1)
        self.cumulative = np.concatenate([[0], np.cumsum(share)])
        self.cumulative[-1] = 1 << _COUNTS
        self.owner: np.ndarray | None = None

    def mix(self) -> None:
        """Set both guesses and the three weights of every lane."""
        self.one = self.last
        self.two = self.size + (((self.before * 0x2C1B3C6D + self.last * 0x297A2D39) >> 7) & (_CONTEXTS - 1))
        self.known1, self.known2 = self.guesses[self.one], self.guesses[self.two]
        self.guess1, self.guess2 = (self.known1 >> 2).astype(np.int64), (self.known2 >> 2).astype(np.int64)
        self.state = (self.known1 & _RECORD) * 4 + (self.known2 & _RECORD) + 16 * (self.guess1 == self.guess2)
        share = self.hits / self.hits.sum(axis=1, keepdims=True) * (15 / 16)
        weights = (share[:, :2] * (1 << _WEIGHT)).astype(np.int64)
        weights[16:, 0] = 0
        self.weight1, self.weight2 = (w[self.state] for w in np.ascontiguousarray(weights.T) << (_TOTAL - _WEIGHT))
        self.rest = ((1 << _WEIGHT) - weights.sum(axis=1))[self.state]

    def below(self, ids: np.ndarray) -> np.ndarray:
        """Share of smaller ids in the order-0 part of the mixture."""
        return (self.rest * self.cumulative[ids]) >> (_COUNTS + _WEIGHT - _TOTAL)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id in the mixed distribution."""
        start = self.below(ids)
        size = self.below(ids + 1) - start + self.weight1 * (self.guess1 == ids) + self.weight2 * (self.guess2 == ids)
        return start + self.weight1 * (self.guess1 < ids) + self.weight2 * (self.guess2 < ids), size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value."""
        low, high = np.minimum(self.guess1, self.guess2), np.maximum(self.guess1, self.guess2)
        swapped = (self.weight1 - self.weight2) * (self.guess1 < self.guess2)
        weight_low, weight_high = self.weight2 + swapped, self.weight1 - swapped
        beyond = value >= self.below(low + 1) + weight_low
        is_low = (value >= self.below(low)) & ~beyond
        value = value - weight_low * beyond
        is_high = ~is_low & (value >= self.below(high)) & (value < self.below(high + 1) + weight_high)
        value = value - weight_high * (value >= self.below(high + 1) + weight_high)
        ids = high + (low - high) * is_low
        other = np.flatnonzero(~is_low & ~is_high)
        place = (((value[other] + 1) << (_COUNTS + _WEIGHT - _TOTAL)) - 1) // self.rest[other]
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.cumulative))
        ids[other] = self.owner[place]
        return ids

    def learn(self, ids: np.ndarray) -> None:
        hit1, hit2 = self.guess1 == ids, self.guess2 == ids
        outcome = hit2 + 2 * ~(hit1 | hit2)
        self.hits += np.bincount(self.state * 3 + outcome, minlength=96).reshape(32, 3)
        new = ids.astype(np.int32) << 2
        for context, known, hit in ((self.one, self.known1, hit1), (self.two, self.known2, hit2)):
            record = known & _RECORD
            # a hit lengthens the record, a miss shortens it; without a record the id becomes the guess
            kept = known + (hit & (record < _RECORD)) - ~hit
            self.guesses[context] = kept + (new - kept) * ~(hit | (record > 0))
        self.before, self.last = self.last, ids
        self.fresh.append(ids)
        self.steps += 1
        if self.steps in (1, 2, 4, 8) or self.steps % 16 == 0:
            self._count()


def _shape(n: int) -> tuple[int, int]:
    lanes = max(min(LANES, n // LEAST_STEPS), 1)
    return lanes, -(-n // lanes)


def encode(ids: np.ndarray) -> bytes:
    """A block of ids (0 to MAX_ID - 1) as bytes; an empty block is allowed."""
    n = len(ids)
    if not n:
        return _HEADER.pack(0, 0, 0, 0)
    lanes, steps = _shape(n)
    size = int(ids.max()) + 1
    if size > MAX_ID or ids.min() < 0:
        raise ValueError(f"ids must lie between 0 and {MAX_ID - 1}")
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes, size)
    low, width = np.zeros(lanes, _U), np.full(lanes, 1 << 48, _U)
    digits = np.zeros((lanes, 2 * steps + 3), np.uint32)
    used = np.zeros(lanes, np.int64)
    for row in table:
        model.mix()
        start, share = model.interval(row)
        unit = width >> _U(_TOTAL)
        low += unit * start.view(_U)
        width = unit * share.view(_U)
        carry = np.flatnonzero(low > _MASK)
        digits[carry, used[carry] - 1] += np.uint32(1)
        low &= _MASK
        short = np.flatnonzero(width < _LOW)
        while len(short):
            digits[short, used[short]] = low[short] >> _LOW_BITS
            used[short] += 1
            low[short] = (low[short] << _DIGIT) & _MASK
            width[short] <<= _DIGIT
            short = short[width[short] < _LOW]
        model.learn(row)
    every = np.arange(lanes)
    for _ in range(3):
        digits[every, used] = low >> _LOW_BITS
        used += 1
        low = (low << _DIGIT) & _MASK
    for column in range(int(used.max()) - 1, 0, -1):
        digits[:, column - 1] += digits[:, column] >> np.uint32(16)
    data = digits.astype("<u2")[np.arange(digits.shape[1]) < used[:, None]]
    body = used.astype("<u4").tobytes() + data.tobytes()
    return _HEADER.pack(n, size, len(body), zlib.crc32(ids.astype("<u4").tobytes() + body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if its checksum or length is wrong."""
    if len(block) < _HEADER.size:
        raise ValueError("token block is truncated")
    n, size, length, check = _HEADER.unpack_from(block)
    body = block[_HEADER.size :]
    if len(body) != length:
        raise ValueError("token block is truncated")
    if not n:
        return np.zeros(0, np.uint32)
    lanes, steps = _shape(n)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    digits = np.concatenate([np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)]).astype(_U)
    at = np.cumsum(used) - used
    if int(used.sum()) != len(digits) - 4:
        raise ValueError("token block is damaged")
    model = _Model(lanes, size)
    width, code = np.full(lanes, 1 << 48, _U), np.zeros(lanes, _U)
    for _ in range(3):
        code = (code << _DIGIT) | digits[at]
        at += 1
    table = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.mix()
        unit = width >> _U(_TOTAL)
        row = model.find(np.minimum(code // unit, _U((1 << _TOTAL) - 1)).astype(np.int64))
        start, share = model.interval(row)
        code -= unit * start.view(_U)
        width = unit * share.view(_U)
        short = np.flatnonzero(width < _LOW)
        while len(short):
            code[short] = (code[short] << _DIGIT) | digits[np.minimum(at[short], len(digits) - 1)]
            at[short] += 1
            width[short] <<= _DIGIT
            short = short[width[short] < _LOW]
        model.learn(row)
        table[step] = row
    ids = table.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes() + body) != check:
        raise ValueError("token block does not match its checksum")
    return ids
