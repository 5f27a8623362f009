"""Turn documents into fill-in-the-middle examples.

A text is cut twice at random between units, a unit being a run of ASCII letters or
any other single character, and its middle part moves to the end. A model trained on
such texts learns to fill a gap from what stands before and after it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.text_arrays import text_slices
from caseflow.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of characters. All but the first begin a unit.
_INNER_LETTER, _FIRST_LETTER, _ASCII, _WIDE = range(4)
_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n_units", "first", "second")])


def _classes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of texts standing end to end, and where the texts begin."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[offsets[:-1][np.diff(offsets) > 0]] = False
    classes = np.where(letter, np.where(inner, _INNER_LETTER, _FIRST_LETTER), np.where(data < 128, _ASCII, _WIDE))
    heads = (data & 0xC0) != 0x80
    return classes[heads].astype(np.uint8), np.concatenate([[0], np.cumsum(heads)])[offsets]


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of units of each text, and for each draw the characters before a cut.

    A draw modulo (units + 1) says how many units stand before the cut. The number of
    units before a place is the sum of the ranks of the classes that begin one, and
    bisection finds the last place with so many.
    """
    classes, bounds = _classes(data, offsets)
    ranks = WaveletMatrix(classes, digits=2)

    def units_before(places: np.ndarray) -> np.ndarray:
        return sum(ranks.rank(symbol, places) for symbol in (_FIRST_LETTER, _ASCII, _WIDE))

    before = units_before(bounds)
    units = np.diff(before)
    cuts = []
    for draw in draws:
        wanted = before[:-1] + draw % (units + 1)
        low, high = bounds[:-1].copy(), bounds[1:].copy()
        while np.any(low < high):
            middle = (low + high + 1) >> 1
            enough = units_before(middle) > wanted
            high = np.where(enough, middle - 1, high)
            low = np.where(enough, low, middle)
        cuts.append(low - bounds[:-1])
    return units, cuts


@F.arrow_udf(_CUTS)
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    columns: list[list[np.ndarray]] = [[], [], []]
    for first, data, offsets in text_slices(text):
        rows = slice(first, first + len(offsets) - 1)
        units, (a, b) = cut_places(data, offsets, [one.to_numpy()[rows], other.to_numpy()[rows]])
        for column, values in zip(columns, (units, np.minimum(a, b), np.maximum(a, b)), strict=True):
            column.append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in columns],
                                      names=_CUTS.names)


def _draw(digest: Column, i: int) -> Column:
    """The i-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``doc`` (the input row), ``n_units``, ``form``, ``prefix``,
    ``middle``, ``suffix`` and the rearranged ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle, each after its marker), ``spm`` (suffix
    first, for ``suffix_first_percent`` of the changed texts) or ``plain`` for a text that
    stays as it is: an empty or NULL one, one that contains a marker, and those that are
    not among the ``percent`` drawn. A plain text has no parts. All draws come from the
    seed and the document's id, so reruns agree and equal rows give equal rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.struct("*").alias("doc"), text.alias("text"), digest.alias("digest"))
    cut = drawn.select("*", _cuts("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)).alias("cuts"))
    marked = F.col("text").rlike("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    plain = (F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")

    def part(start: Column, length: Column) -> Column:
        return F.when(F.col("form") != "plain", F.substring(F.col("text"), (start + 1).cast("int"), length.cast("int")))

    first, second = F.col("cuts.first"), F.col("cuts.second")
    parts = cut.select("doc", "text", "cuts", form.alias("form")).select(
        "doc", "text", "form", F.col("cuts.n_units").alias("n_units"), part(F.lit(0), first).alias("prefix"),
        part(first, second - first).alias("middle"), part(second, F.char_length("text") - second).alias("suffix"))
    before, after = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.concat(
        F.when(F.col("form") == "psm", F.concat(before, after)).otherwise(F.concat(after, before)), F.lit(MIDDLE), "middle"))
    return parts.select("doc", "n_units", "form", "prefix", "middle", "suffix", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an example, from its output and form alone."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(
        F.concat(second, middle, first))
