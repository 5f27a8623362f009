"""Two-word phrases whose words stand together far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import word_pattern

# Words with only white space between them, as one run.
_RUN = rf"{word_pattern}(?:[ \t\r\n]+{word_pattern})+"


def word_phrases(posts: DataFrame, least_count: int = 10, least_lift: int = 10) -> DataFrame:
    """Pairs of successive words in ``text`` that occur together often, and more often than by chance.

    A pair has nothing but spaces, tabs or line breaks between its words. ``lift`` is how
    many times more often it occurs than if its first and second word were drawn apart;
    it is compared with ``least_lift`` in whole numbers, never rounded.

    Posts become counts per pair before any of them meet. How often a word comes first
    or second is then summed from these counts and joined back, so that no task holds
    all pairs of a common word.
    """
    runs = posts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_RUN), F.lit(0))).alias("run"))
    words = runs.select(F.split("run", r"[ \t\r\n]+").alias("words"))
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("second_word"))).alias("pair"))
    counts = pairs.select("pair.first_word", "pair.second_word").groupBy("first_word", "second_word").agg(
        F.count(F.lit(1)).alias("count"))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("as_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("as_second"))
    everything = counts.agg(F.sum("count").alias("all_pairs"))

    wide = F.lit(1).cast("decimal(19,0)")
    together = wide * F.col("count") * everything.scalar()
    apart = wide * F.col("as_first") * F.col("as_second")
    return (counts.where(F.col("count") >= least_count)
            .join(firsts, "first_word").join(seconds, "second_word")
            .where(together >= apart * least_lift)
            .select("first_word", "second_word", "count",
                    (together.cast("double") / apart.cast("double")).alias("lift")))
