"""Texts of an Arrow batch as flat numpy arrays, and hashes of any substring.

Tasks that need more than built-in functions look at many documents at once: the
texts of a slice of the batch stand end to end in one array, with the offset of
each text, and every step is a vector operation over that array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes``.

    Yields (first row, UTF-8 bytes, offsets), offsets being one longer than the
    run. NULL is an empty text. A text longer than the limit gets its own run.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grown(powers: np.ndarray, base: int, size: int) -> np.ndarray:
    if len(powers) >= size:
        return powers
    steps = np.full(max(size, 2 * len(powers)), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class SubstringHash:
    """64-bit hashes of substrings of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        global _powers, _inverses
        _powers = _grown(_powers, _BASE, len(values) + 1)
        _inverses = _grown(_inverses, _INVERSE, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * _powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal substrings, wherever they start."""
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word.

    A word is a run of bytes other than space and 0x09-0x0D inside one text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)
