"""Elias-Fano coding of non-decreasing integers.

Each value is split: its low bits are stored as they are, its high bits as the
distance from the previous one in unary. With n values up to u this takes about
2 + log2(u / n) bits each. The bit positions of every 256th value are kept too,
so one value is found by reading a few bytes from there (a select).
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<qqqq")
EVERY = 256


class EliasFano:
    """Sorted values, read one at a time with ``[i]`` or all with ``values()``."""

    def __init__(self, n: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.least, self.low_bits, self.low, self.high, self.samples = n, least, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        least = int(values[0])
        v = (values - least).astype(np.uint64)
        width = max(0, (int(v[-1]) // n).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((v[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (v >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(n, least, width, low, np.packbits(bits, bitorder="little"), ones[::EVERY].astype(np.uint32))

    def values(self) -> np.ndarray:
        if not self.n:
            return np.zeros(0, np.int64)
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (high << self.low_bits) + low + self.least

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, skip = int(self.samples[i // EVERY]), i % EVERY
        # the sampled one-bit is number 0 from here; walk on to number ``skip``
        at, first = start // 8, start % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[at : at + 64], bitorder="little")[first:])
            if skip < len(ones):
                place = at * 8 + first + int(ones[skip])
                break
            skip, at, first = skip - len(ones), at + 64, 0
        bit = i * self.low_bits
        held = int.from_bytes(self.low[bit // 8 : (bit + self.low_bits + 7) // 8].tobytes(), "little")
        low = held >> bit % 8 & (1 << self.low_bits) - 1
        return (place - i << self.low_bits) + low + self.least

    def to_bytes(self) -> bytes:
        """Four 64-bit numbers (count, least value, low bits, bytes of the high
        part), then the low part, the high part and the 32-bit samples."""
        head = HEAD.pack(self.n, self.least, self.low_bits, len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at byte ``at`` and the place after it."""
        n, least, width, n_high = HEAD.unpack_from(data, at)
        low = at + HEAD.size
        high = low + (n * width + 7) // 8
        samples = high + n_high
        end = samples + 4 * -(-n // EVERY)
        return cls(
            n, least, width,
            np.frombuffer(data, np.uint8, high - low, low),
            np.frombuffer(data, np.uint8, n_high, high),
            np.frombuffer(data, "<u4", -(-n // EVERY), samples),
        ), end
