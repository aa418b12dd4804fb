"""Counts of short runs of numbers, packed without loss into few bytes for each distinct run.

Each run of up to four numbers is one large number. An invertible permutation spreads these evenly, so their
leading bits (the quotient) need not be stored: one small size for each quotient says how
many entries it has, and only the remainders follow, in order. Filters of the same
bits merge like sorted lists, and every run and count can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowpair.llm.packed import run_starts
from rowpair.llm.words import mix

LENGTH = 4  # numbers in a run; shorter runs end in zeros
QUOTIENT_BITS = 20


def _half(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    return first << np.uint64(bits) | second


def permute(runs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of four numbers below 2**bits as two halves of 2 * bits bits each, spread by a Feistel network."""
    mask = np.uint64((1 << 2 * bits) - 1)
    high, low = _half(runs[:, 0], runs[:, 1], bits), _half(runs[:, 2], runs[:, 3], bits)
    for turn in range(4):
        high, low = low, high ^ (mix(low + np.uint64(turn + 1)) & mask)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """The rows that `permute` turned into these halves."""
    mask, one = np.uint64((1 << 2 * bits) - 1), np.uint64((1 << bits) - 1)
    for turn in reversed(range(4)):
        high, low = low ^ (mix(high + np.uint64(turn + 1)) & mask), high
    return np.stack([high >> np.uint64(bits), high & one, low >> np.uint64(bits), low & one], axis=1)


def _sorted_order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The order by `high`, then `low`. Few different runs share a high half, so only theirs are sorted twice."""
    order = np.argsort(high)
    high, low = high[order], low[order]
    wrong = np.flatnonzero((high[1:] == high[:-1]) & (low[1:] < low[:-1]))
    if len(wrong):
        shared = np.isin(high, high[wrong])
        again = order[shared]
        order[shared] = again[np.lexsort((low[shared], high[shared]))]
    return order


def _to_bytes(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _from_bytes(data: bytes, width: int, count: int) -> np.ndarray:
    whole = np.zeros((count, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8).reshape(count, width)
    return whole.view("<u8").ravel()


@dataclass
class Filter:
    """Distinct permuted runs in order, with their counts."""

    bits: int  # of each number
    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bits: int, runs: np.ndarray) -> Filter:
        return cls(bits, *permute(runs, bits), np.ones(len(runs), np.int64))._summed()

    @classmethod
    def merged(cls, filters: list[Filter]) -> Filter:
        """All entries of some filters of the same bits, with counts of equal runs added."""
        return cls(filters[0].bits, *(np.concatenate([getattr(f, c) for f in filters]) for c in ("high", "low", "counts")))._summed()

    def _summed(self) -> Filter:
        order = _sorted_order(self.high, self.low)
        high, low = self.high[order], self.low[order]
        starts = run_starts(high, low)
        counts = np.add.reduceat(self.counts[order], starts) if len(starts) else self.counts
        return Filter(self.bits, high[starts], low[starts], counts)

    def runs(self) -> np.ndarray:
        return restore(self.high, self.low, self.bits)

    def _widths(self) -> tuple[int, int, int]:
        """The bits of a high half's remainder, and the bytes of both stored halves."""
        rest = 2 * self.bits - QUOTIENT_BITS
        return rest, -(-rest // 8), -(-2 * self.bits // 8)

    def pieces(self, split_bits: int) -> list[tuple[int, bytes, bytes, bytes, bytes]]:
        """The filter cut by its first `split_bits` quotient bits into (piece, sizes, remainders, repeated, counts).

        `repeated` has a bit for each entry that says whether a count above one is stored for it.
        """
        rest, wide_high, wide_low = self._widths()
        quotient = (self.high >> np.uint64(rest)).astype(np.int64)
        piece = quotient >> (QUOTIENT_BITS - split_bits)
        places = 1 << (QUOTIENT_BITS - split_bits)
        out = []
        starts = run_starts(piece)
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(piece)]):
            sizes = np.bincount(quotient[start:end] % places, minlength=places)
            counts = self.counts[start:end]
            remainders = _to_bytes(self.high[start:end] & np.uint64((1 << rest) - 1), wide_high) + _to_bytes(self.low[start:end], wide_low)
            repeated = counts > 1
            out.append((int(piece[start]), sizes.astype("<u2").tobytes(), remainders, np.packbits(repeated).tobytes(), counts[repeated].astype("<i8").tobytes()))
        return out

    @classmethod
    def from_piece(cls, bits: int, split_bits: int, piece: int, sizes: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> Filter:
        """The part of a filter that `pieces` wrote."""
        found = cls(bits, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, np.int64))
        rest, wide_high, wide_low = found._widths()
        places = 1 << (QUOTIENT_BITS - split_bits)
        quotient = np.repeat(np.arange(places, dtype=np.uint64), np.frombuffer(sizes, "<u2")) + np.uint64(piece * places)
        n = len(quotient)
        found.high = quotient << np.uint64(rest) | _from_bytes(remainders[: n * wide_high], wide_high, n)
        found.low = _from_bytes(remainders[n * wide_high :], wide_low, n)
        found.counts = np.ones(n, np.int64)
        found.counts[np.unpackbits(np.frombuffer(repeated, np.uint8), count=n).astype(bool)] = np.frombuffer(counts, "<i8")
        return found
