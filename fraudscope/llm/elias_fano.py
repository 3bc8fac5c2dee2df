"""Elias-Fano coding of a non-decreasing list of integers, with direct access.

Each value is cut in two: its low bits are packed side by side, its high part is written in
unary into one bit string. That takes about two bits a value more than the low bits alone.
The position of every 64th one in the bit string is kept in 32 bits, so that ``select``
reads a value by looking at a few bytes only.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 64
HEAD = struct.Struct("<QqBxxxxxxxQ")  # values, first value, low bits, bytes of the high part


def write(values: np.ndarray) -> bytes:
    values = np.asarray(values, np.int64)
    n = len(values)
    first = int(values[0]) if n else 0
    rest = (values - first).view(np.uint64)
    low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
    high = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
    unary[high] = 1
    packed = np.packbits(unary, bitorder="little").tobytes()
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little").tobytes()
    return HEAD.pack(n, first, low_bits, len(packed)) + high[::STEP].astype("<u4").tobytes() + packed + low


class Reader:
    def __init__(self, data: bytes | memoryview):
        self.n, self.first, self.low_bits, size = HEAD.unpack_from(data)
        marks = -(-self.n // STEP)
        self.marks = np.frombuffer(data, "<u4", marks, HEAD.size)
        self.high = np.frombuffer(data, np.uint8, size, HEAD.size + 4 * marks)
        start = HEAD.size + 4 * marks + size
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), start)
        self.end = start + len(self.low)

    def select(self, k: int) -> int:
        """The value at index k."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        at, left = int(self.marks[k // STEP]), k % STEP
        byte, left = at // 8, left + int(self.high[at // 8] & ((1 << at % 8) - 1)).bit_count()
        while (ones := int(self.high[byte]).bit_count()) <= left:
            byte, left = byte + 1, left - ones
        place = [b for b in range(8) if self.high[byte] >> b & 1][left]
        bits = k * self.low_bits
        part = int.from_bytes(self.low[bits // 8 : (bits + self.low_bits + 7) // 8].tobytes(), "little")
        return self.first + ((byte * 8 + place - k) << self.low_bits) + (part >> bits % 8 & ((1 << self.low_bits) - 1))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return self.first + ((ones - np.arange(self.n)) << self.low_bits) + low
