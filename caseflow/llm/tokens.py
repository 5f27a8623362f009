"""Token ids of many texts at once, exactly as the tokenizers library gives them.

Tokenizers that split texts into words, numbers and symbols never join characters
across the place where white space begins, or where a stop follows a letter. So texts
are cut there, each distinct piece of a slice is encoded once, and pieces met in
earlier slices are not encoded again.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About 25 MB in a worker process, which stays alive between tasks.
_KEPT_PIECES = 400_000
_ENCODED_AT_ONCE = 20_000


_SPACE, _STOP, _LETTER = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[list(b",.;:!?)")] = _STOP
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER


def split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts standing end to end: at texts, white space and stops.

    Only ASCII white space is cut off, and not where it may go on a run that began
    with white space outside ASCII (0xC2 or 0xE1 to 0xE3 begin such characters).
    """
    kinds = _KINDS[data]
    before, here = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero(((here == _SPACE) & (before != _SPACE)) | ((here == _STOP) & (before == _LETTER))) + 1
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    two_before, three_before = padded[cuts], padded[np.maximum(cuts - 1, 0)]
    wide = (two_before == 0xC2) | ((three_before >= 0xE1) & (three_before <= 0xE3))
    begins = np.zeros(len(data) + 1, bool)
    begins[cuts[~wide]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    """Token ids for slices of texts."""

    def __init__(self, tokenizer_path: str) -> None:
        # Spark already runs one worker for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # Known pieces; the ids of piece i are _ids[_bounds[i]:_bounds[i + 1]].
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in order, and the offset of each text in them."""
        if len(data) == 0:
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = split_points(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        number = self._numbers(pieces.dictionary)[pieces.indices.to_numpy()]
        first = self._bounds[number]
        lengths = self._bounds[number + 1] - first
        done = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(done[-1]) + np.repeat(first - done[:-1], lengths)
        return self._ids[places], done[np.searchsorted(starts, offsets)]

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece among the known ones, after encoding new ones."""
        if len(self._pieces) > _KEPT_PIECES or len(self._ids) > 8 * _KEPT_PIECES:
            self._forget(len(self._pieces) // 2 + 1)
        found = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(found.is_null())
        numbers = found.fill_null(0).to_numpy().astype(np.int64)
        numbers[found.is_null().to_numpy(zero_copy_only=False)] = len(self._pieces) + np.arange(len(new))
        for first in range(0, len(new), _ENCODED_AT_ONCE):
            chunk = new.slice(first, _ENCODED_AT_ONCE).to_pylist()
            ids = [piece.ids for piece in self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)]
            ends = self._bounds[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
            self._bounds = np.concatenate([self._bounds, ends])
        self._pieces = pa.concat_arrays([self._pieces, new])
        return numbers

    def _forget(self, n: int) -> None:
        """Drop the ``n`` pieces known for longest."""
        self._pieces = pa.concat_arrays([self._pieces.slice(n)])
        self._ids = self._ids[self._bounds[n]:].copy()
        self._bounds = self._bounds[n:] - self._bounds[n]


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(tokenizer_path)
