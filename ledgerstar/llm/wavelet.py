"""A wavelet matrix: a sequence of whole numbers as bit-planes that can be searched without unpacking them.

Plane by plane, from the highest bit down, the numbers with a 0 move before those with a 1 and else keep
their order. Counting ones up to a place (rank) follows a number from plane to plane, and finding the n-th
one (select) leads back. Both use a count stored for every 512 bits.
"""

from __future__ import annotations

import numpy as np

_WORDS = 8  # 64-bit words from one stored count to the next


class WaveletMatrix:
    """``planes``: packed bits, a row per bit; ``ranks``: ones before every 512th bit; ``zeros``: zeros per plane."""

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray, zeros: np.ndarray):
        self.size, self.planes, self.ranks, self.zeros = size, planes, ranks, zeros

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> "WaveletMatrix":
        """The matrix of whole numbers from 0 to 2**bits - 1."""
        size = len(values)
        words = -(-size // (64 * _WORDS)) * _WORDS
        planes = np.zeros((bits, words), dtype="<u8")
        zeros = np.zeros(bits, dtype="<u4")
        rest = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            ones = (rest >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[:len(packed)] = packed
            low = rest.compress(~ones)
            zeros[level] = len(low)
            rest = np.concatenate([low, rest.compress(ones)])
        counts = np.bitwise_count(planes).reshape(bits, -1, _WORDS).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros((bits, counts.shape[1]), dtype="<u4")
        np.cumsum(counts[:, :-1], axis=1, out=ranks[:, 1:])
        return cls(size, planes, ranks, zeros)

    @classmethod
    def load(cls, size: int, planes: bytes, ranks: bytes, zeros: bytes) -> "WaveletMatrix":
        own = np.frombuffer(zeros, dtype="<u4")
        return cls(size, np.frombuffer(planes, dtype="<u8").reshape(len(own), -1),
                   np.frombuffer(ranks, dtype="<u4").reshape(len(own), -1), own)

    def _ones_before(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        if at >= self.size:
            return self.size - int(self.zeros[level])
        word = at // 64
        first = word // _WORDS
        row = self.planes[level]
        found = int(self.ranks[level, first]) + int(np.bitwise_count(row[first * _WORDS:word]).sum())
        return found + (int(row[word]) & ((1 << at % 64) - 1)).bit_count()

    def _place_of(self, level: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) bit of that value in a plane: the last place with ``nth`` of them before it."""
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high + 1) // 2
            ones = self._ones_before(level, middle)
            low, high = (middle, high) if (ones if bit else middle - ones) <= nth else (low, middle - 1)
        return low

    def access(self, at: int) -> int:
        """The number at a place."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, at // 64]) >> at % 64 & 1
            ones = self._ones_before(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a number within start..end lie behind the last plane."""
        bits = len(self.planes)
        if not 0 <= value < 1 << bits:
            return 0, 0
        for level in range(bits):
            before, after = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (bits - 1 - level) & 1:
                start, end = int(self.zeros[level]) + before, int(self.zeros[level]) + after
            else:
                start, end = start - before, end - after
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a number occurs from ``start`` up to before ``end``."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def places(self, value: int, start: int = 0, end: int | None = None) -> list[int]:
        """All places of a number from ``start`` up to before ``end``, in order."""
        found = []
        bits = len(self.planes)
        for at in range(*self._range(value, start, self.size if end is None else end)):
            for level in reversed(range(bits)):
                bit = value >> (bits - 1 - level) & 1
                at = self._place_of(level, bit, at - int(self.zeros[level]) if bit else at)
            found.append(at)
        return found

    def values(self) -> np.ndarray:
        """The whole sequence: the planes' moves undone from the last to the first."""
        bits = len(self.planes)
        rest = np.zeros(self.size, dtype=np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            zeros = int(self.zeros[level])
            before = np.empty_like(rest)
            # Places instead of the mask itself: numpy is several times faster with them.
            before[np.flatnonzero(~ones)] = rest[:zeros]
            before[np.flatnonzero(ones)] = rest[zeros:] | (1 << (bits - 1 - level))
            rest = before
        return rest
