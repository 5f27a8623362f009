"""Quality rules as a table of thresholds, compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import SPACES, let

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on was as by not are at this "
    "der die das und ist nicht von zu mit sich auf den ein eine für im dem "
    "le la les de des et est un une que qui dans pour pas au du en sur avec "
    "el los las y es por con para no se su al lo"
).split()
# As written inside a sentence and at its start.
_STOP_FORMS = sorted({*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS)})
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= metric <= high``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")


# Ratios are 0 for a text without words, which the word count rejects in any case.
RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_ratio", high=0.3),
    Rule("mean_word_chars", low=2, high=20),
    Rule("symbol_ratio", high=0.05),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.4),
)


def _run_hashes(words: Column, doublings: int) -> Column:
    """A hash of the ``2 ** doublings`` words from each place on, built by joining
    neighbouring runs of half the length; runs that pass the end are left out."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in range(doublings):
        hashes = let(hashes, _joined_with_next(2**step))
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - 2**doublings + 1, F.lit(0))))


def _joined_with_next(distance: int) -> Callable[[Column], Column]:
    return lambda half: F.zip_with(half, F.slice(half, distance + 1, F.size(half)), lambda a, b: F.xxhash64(a, b))


def _n_repeat_words(words: Column, doublings: int) -> Column:
    """Words inside runs of ``2 ** doublings`` words that occur at least twice.

    Most texts repeat no run, which the number of distinct hashes shows. In the
    others the hashes are sorted with their places, so that a repeated run stands
    next to its equal; the places of repeated runs, in order, then cover the run
    length less what the one before has covered.
    """
    length = 2**doublings

    def marked(runs: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(runs, i).h == F.get(runs, j).h, F.lit(False))

        repeated = F.filter(runs, lambda run, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(repeated, lambda run: run.i))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("end")),
            lambda seen, i: F.struct((seen.n + length - F.greatest(F.lit(0), seen.end - i)).alias("n"),
                                     (i + length).alias("end")),
            lambda seen: seen.n)

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(placed, marked), covered))

    return let(_run_hashes(words, doublings), counted)


def _words(text: Column) -> Column:
    """Runs of non-space characters. Splitting is faster than extracting; a text
    without words splits into one empty string."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+", -1))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a NULL text has no words."""
    whole = F.coalesce(text, F.lit(""))

    def counted(t: Column) -> Column:
        n_words = F.size(t.words)
        return F.struct(
            n_words.cast("long").alias("n_words"),
            F.char_length(F.array_join(t.words, "")).cast("long").alias("word_chars"),
            F.regexp_count(t.text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.size(t.lines).cast("long").alias("n_lines"),
            (F.size(t.lines) - F.size(F.array_distinct(t.lines))).cast("long").alias("n_dup_lines"),
            _n_repeat_words(t.words, 3).cast("long").alias("n_repeat_words"),
            F.size(F.filter(t.words, lambda w: w.isin(_STOP_FORMS))).cast("long").alias("n_stop_words"),
        )

    return let(F.struct(
        whole.alias("text"), _words(whole).alias("words"),
        F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines")), counted)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) == 0, F.lit(0.0)).otherwise(F.col(part) / F.col(whole))


RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
}


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as ``doc`` (a struct), its measures and ``failed_rules``.

    ``failed_rules`` names the metrics outside their thresholds, in table order;
    it is empty for a document to keep. NULL, empty and blank texts fail the word
    count. Everything is one projection of built-in functions over one scan: no
    shuffle, and no row depends on another, so repeated rows and ties do not matter.
    """
    measured = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                           F.explode(F.array(measures(F.col(text_col)))).alias("m")).select("doc", "m.*")
    ratios = measured.select("*", *[_ratio(*parts).alias(name) for name, parts in RATIOS.items()])
    failed = [F.when(~F.col(r.metric).between(r.low, r.high), F.lit(r.metric)) for r in rules]
    return ratios.withColumn("failed_rules", F.array_compact(F.array(*failed)))
