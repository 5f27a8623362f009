"""Wavelet matrix: how often each symbol occurs before any place of a sequence."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A row of bits that counts the ones before any place in constant time."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self._words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Ranks over a sequence of symbols below ``2 ** digits``.

    Each binary digit, the highest first, has a row of bits; before the next row the
    symbols are parted by this digit, zeros first, and otherwise keep their order.
    """

    def __init__(self, symbols: np.ndarray, digits: int) -> None:
        self._rows = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            self._rows.append((digit, _Bits(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` symbols are ``symbol``."""
        low, high = np.zeros(1, np.int64), places
        for digit, bits, zeros in self._rows:
            if symbol >> digit & 1:
                low, high = zeros + bits.ones_before(low), zeros + bits.ones_before(high)
            else:
                low, high = low - bits.ones_before(low), high - bits.ones_before(high)
        return high - low
