"""Elias-Fano coding of ascending integers, with a select structure.

A number keeps its low bits as they are; its high part stands as the position
of a one in a bit string. `n` numbers below `u` take about 2 + log2(u / n) bits
each. `select` finds the k-th one through the number of ones before each block
of the bit string, so any number can be read without decoding those before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits
STEP = 1 << 16  # numbers coded at a time, to bound memory


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        """`low` and `high` hold bytes, least significant bit first."""
        self.n, self.low_bits, self.low = n, low_bits, low
        self.high = np.concatenate([high, np.zeros(-len(high) % (BLOCK // 8), np.uint8)])
        ones = np.bitwise_count(self.high).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
        self.before = np.concatenate([np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code ascending, non-negative 64-bit integers."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        shift = np.uint64(low_bits)
        high = np.zeros((n + (int(values[-1]) >> low_bits if n else 0)) // 8 + 1, np.uint8)
        at = (values >> shift) + np.arange(n, dtype=np.uint64)
        np.bitwise_or.at(high, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        weights = np.arange(low_bits, dtype=np.uint64)
        low = [np.packbits((values[i : i + STEP, None] >> weights & np.uint64(1)).astype(np.uint8), bitorder="little") for i in range(0, n, STEP)]
        return cls(n, low_bits, np.concatenate([*low, np.zeros(0, np.uint8)]), high)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Numbers `start` to `stop` (exclusive), reading only their part of the code."""
        count = stop - start
        if count <= 0:
            return np.zeros(0, np.int64)
        first = int(np.searchsorted(self.before, start, "right")) - 1
        last = int(np.searchsorted(self.before, stop, "left"))
        bits = np.unpackbits(self.high[first * BLOCK // 8 : last * BLOCK // 8], bitorder="little")
        skip = start - int(self.before[first])
        ones = np.flatnonzero(bits)[skip : skip + count] + first * BLOCK
        high = ones - np.arange(start, stop)
        begin, end = start * self.low_bits, stop * self.low_bits
        low = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :][: end - begin]
        return (high << self.low_bits) + low.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def parts(self) -> tuple[bytes, bytes]:
        return self.low.tobytes(), self.high.tobytes()
