"""Toxicity scores from bags of character n-grams.

A word is the average of the vectors of its character n-grams, and a linear softmax
over that average says how toxic it is. Vectors and softmax are trained together, so
a misspelling never seen in training shares most of its n-grams with the word it
stands for. A document is as toxic as its most toxic word: one insult in a long text
counts, which an average over the whole text would drown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.text_arrays import SubstringHash, text_slices, words_of

_BUCKETS = 1 << 17
_LENGTHS = (3, 4, 5)
# Capital letters to small ones; what may stand at the edge of a word to space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[ord(c) for c in "\t\n\x0b\f\r.,;:!?()[]{}\"|"]] = 32


@dataclass
class Model:
    """Logit of each n-gram bucket; a word's logit is their average plus ``bias``."""

    buckets: np.ndarray
    bias: float


def word_bags(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each word, word by word, and where each word begins.

    ``data`` has a space on both sides of every word; these count as characters, so
    beginnings and endings are n-grams of their own. The whole word is one more.
    """
    hashes = SubstringHash(data)
    first, last = starts - 1, ends + 1
    words, buckets = [np.arange(len(starts))], [hashes.of(first, last)]
    for length in _LENGTHS:
        counts = np.maximum(last - first - length + 1, 0)
        word = np.repeat(np.arange(len(starts)), counts)
        at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        words.append(word)
        buckets.append(hashes.of(at, at + length))
    order = np.argsort(np.concatenate(words), kind="stable")
    sizes = np.bincount(np.concatenate(words), minlength=len(starts))
    return (np.concatenate(buckets)[order] % np.uint64(_BUCKETS)).astype(np.int64), np.cumsum(sizes) - sizes


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words of a slice with spaces between them (bytes, starts and ends), for
    each text its word numbers as (numbers, bounds), and the hash of each word."""
    folded = _FOLD[data]
    starts, ends, bounds = words_of(folded, offsets)
    hashes, where, numbers = np.unique(SubstringHash(folded).of(starts, ends), return_index=True, return_inverse=True)
    lengths = ends[where] - starts[where]
    begins = 1 + np.cumsum(lengths + 1) - (lengths + 1)
    spaced = np.full(int(lengths.sum()) + len(lengths) + 1, 32, np.uint8)
    step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    spaced[np.repeat(begins, lengths) + step] = folded[np.repeat(starts[where], lengths) + step]
    return spaced, np.stack([begins, begins + lengths]), numbers, bounds, hashes


def fit(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, steps: int = 1000, seed: int = 0) -> Model:
    """Train vectors and softmax on labelled texts.

    In the first sixth of the epochs a text is the average of its words, which finds
    words that mark toxic texts; then only the most toxic word of each text learns.
    Small samples are passed over more often, up to about ``steps`` batches.
    """
    bags, bag_starts, docs = [], [], []
    known, ids = np.empty(0, np.uint64), np.empty(0, np.int64)  # hashes in order, and their word numbers
    n_words = n_grams = 0
    for _, data, offsets in text_slices(texts):
        spaced, (starts, ends), numbers, bounds, hashes = _distinct_words(data, offsets)
        new = ~np.isin(hashes, known, assume_unique=True)
        buckets, begins = word_bags(spaced, starts[new], ends[new])
        known, ids = np.append(known, hashes[new]), np.append(ids, n_words + np.arange(new.sum()))
        order = np.argsort(known)
        known, ids = known[order], ids[order]
        own = ids[np.searchsorted(known, hashes)][numbers]
        docs += [np.unique(own[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        bags.append(buckets.astype(np.int32))
        bag_starts.append(begins + n_grams)
        n_words, n_grams = len(known), n_grams + len(buckets)
    if not n_words:
        return Model(np.zeros(_BUCKETS, np.float32), 0.0)
    flat, begins = np.concatenate(bags), np.concatenate([*bag_starts, [n_grams]])
    del bags, bag_starts
    used = [i for i, words in enumerate(docs) if len(words)]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (_BUCKETS, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    squares, softmax_squares, bias = np.full(_BUCKETS, 1e-6, np.float32), np.full((dimensions, 2), 1e-6), 0.0
    n_batches = max(1, len(used) // 128)
    epochs = max(6, steps // n_batches)
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(used), n_batches):
            words = np.concatenate([docs[i] for i in batch])
            sizes = np.array([len(docs[i]) for i in batch])
            firsts = np.cumsum(sizes) - sizes
            direction = softmax[:, 1] - softmax[:, 0]
            lengths = begins[words + 1] - begins[words]
            at = np.cumsum(lengths) - lengths
            grams = flat[np.arange(int(lengths.sum())) + np.repeat(begins[words] - at, lengths)]
            logits = np.add.reduceat((vectors @ direction)[grams], at) / lengths
            if epoch < epochs // 6:
                share = np.repeat(1 / sizes, sizes)
                doc_logits = np.add.reduceat(logits * share, firsts) * 10
            else:
                doc_logits = np.maximum.reduceat(logits, firsts)
                share = (logits == np.repeat(doc_logits, sizes)).astype(float)
            error = 1 / (1 + np.exp(-np.clip(doc_logits + bias, -30, 30))) - labels[batch]
            pull = np.bincount(grams, np.repeat(np.repeat(error, sizes) * share / lengths, lengths), _BUCKETS)
            touched = np.flatnonzero(pull)
            slope = pull[touched] @ vectors[touched]
            softmax_step = np.stack([-slope, slope], axis=1)
            squares[touched] += pull[touched] ** 2
            softmax_squares += softmax_step**2
            vectors[touched] -= 0.5 * (pull[touched] / np.sqrt(squares[touched]))[:, None] * direction
            softmax -= (0.05 * softmax_step / np.sqrt(softmax_squares)).astype(np.float32)
            bias -= 0.1 * float(error.mean())
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), bias)


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_rows: int = 20_000) -> Model:
    """Fit on the texts of at most ``max_rows`` labels, chosen by hash of the id.

    The chosen labels are few enough to broadcast, so texts are not shuffled. The
    sample reaches the driver as lists of distinct words: a long text costs no more
    than its vocabulary. Labels that are NULL or have no text are left out.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col, "label").limit(max_rows))
    words = F.array_join(F.array_distinct(F.split(F.lower(text_col), r'[\s.,;:!?()\[\]{}"|]+')), " ")
    sample = (docs.where(F.col(text_col).isNotNull()).select(id_col, text_col).join(F.broadcast(chosen), id_col)
              .select(words.alias("words"), "label").toArrow())
    if not sample.num_rows:
        return Model(np.zeros(_BUCKETS, np.float32), 0.0)
    return fit(sample.column("words").combine_chunks(), np.asarray(sample.column("label")))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``score``) for every row: the probability that the text is toxic.

    A NULL text and a text without words score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                spaced, (starts, ends), numbers, bounds, _ = _distinct_words(data, offsets)
                scores = np.zeros(len(offsets) - 1)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    buckets, begins = word_bags(spaced, starts, ends)
                    sizes = np.diff(np.append(begins, len(buckets)))
                    logits = np.add.reduceat(model.buckets[buckets], begins) / sizes + model.bias
                    top = np.maximum.reduceat(logits[numbers], bounds[filled])
                    scores[filled] = 1 / (1 + np.exp(-np.clip(top, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores)],
                                                 names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(
        run, T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())]))
