"""Elias-Fano coding of rising numbers, searched many values at a time.

A sequence of n numbers below u takes about 2 + log2(u / n) bits for each: the
low bits are packed, and the high bits are marks in a bit vector.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_EACH = np.uint64(0x0101010101010101)  # one in every byte
_TOP = np.uint64(0x8080808080808080)
# the position of the k-th set bit of every byte, at 8 * byte + k
_IN_BYTE = np.array([(np.flatnonzero([b >> i & 1 for i in range(8)]).tolist() + [0] * 8)[:8] for b in range(256)], dtype=np.uint8).reshape(-1)


def _counts_to_byte(bits: np.ndarray) -> np.ndarray:
    """In each byte of a word, how many bits are set in it and the bytes below."""
    return (np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _EACH) if len(bits) else bits


def _select(words: np.ndarray, ranks: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The position of the k-th set bit (from 0); ``ranks`` counts the set bits before each word."""
    word = np.searchsorted(ranks, k, side="right") - 1
    bits, left = words[word], (k - ranks[word]).astype(np.uint64)
    counts = _counts_to_byte(bits)
    # a byte's top bit stays set where no more than ``left`` bits are set up to it, so the bit sought is above
    shift = np.bitwise_count((left * _EACH | _TOP) - counts & _TOP).astype(np.uint64) << np.uint64(3)
    left -= (counts << np.uint64(8)) >> shift & np.uint64(255)
    byte = bits >> shift & np.uint64(255)
    return (word << 6) + shift.astype(np.int64) + _IN_BYTE[(byte << np.uint64(3) | left).astype(np.int64)]


class EliasFano:
    """A non-decreasing sequence; ``arrays`` hold all of it, so that they can be mapped from a file."""

    def __init__(self, size: int, low_bits: int, arrays: list[np.ndarray]) -> None:
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.ones, self.zeros = self.arrays = arrays

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        spread = np.unpackbits((values & ((_ONE << np.uint64(low_bits)) - _ONE)).view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, :low_bits]
        low = cls._packed(spread.reshape(-1), extra=1)
        marks = np.zeros((top >> low_bits) + n + 2, dtype=np.uint8)
        marks[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        high = cls._packed(marks)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])[:-1]
        return cls(n, low_bits, [low, high, ones, np.arange(len(high)) * 64 - ones])

    @staticmethod
    def _packed(bits: np.ndarray, extra: int = 0) -> np.ndarray:
        raw = np.packbits(bits, bitorder="little").tobytes()
        return np.frombuffer(raw.ljust((len(raw) // 8 + 1 + extra) * 8, b"\0"), dtype=np.uint64)

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), dtype=np.uint64)
        bit = i * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        # shifted in two steps, as a shift by 64 isn't defined
        both = self.low[word] >> shift | self.low[word + 1] << _ONE << (np.uint64(63) - shift)
        return both & ((_ONE << np.uint64(self.low_bits)) - _ONE)

    def get(self, i: np.ndarray) -> np.ndarray:
        high = _select(self.high, self.ones, i) - i
        return (high << self.low_bits) | self._low(i).astype(np.int64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """For each value the place of the first number that isn't below it; ``size`` if there is none."""
        bucket = values >> self.low_bits
        top = len(self.high) * 64 - int(self.ones[-1]) - int(np.bitwise_count(self.high[-1])) - 1
        past = bucket >= top
        bucket = np.minimum(bucket, top - 1)
        # numbers with these high bits stand between two zeros of the bit vector
        at = np.where(bucket > 0, _select(~self.high, self.zeros, np.maximum(bucket - 1, 0)) - bucket + 1, 0)
        end = _select(~self.high, self.zeros, bucket) - bucket
        low = (values & ((1 << self.low_bits) - 1)).astype(np.uint64)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + end[open_]) >> 1
            below = self._low(middle) < low[open_]
            at[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[at[open_] < end[open_]]
        return np.where(past, self.size, np.minimum(at, self.size))
