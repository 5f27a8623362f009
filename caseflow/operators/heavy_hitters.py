"""Approximate most frequent words per day with bounded memory.

Spark's ``approx_top_k`` keeps one frequent-items sketch per day and task and merges
them, so at most a fixed number of counters per day and task is shuffled, however large
the input. A sketch that tracks M items is off by at most 3.5 / M of the day's words.

With every estimate within e*N of the true count, the k words with the highest
estimates include every word whose count exceeds the k-th largest count by more than
2*e*N, and contain no word below it by more than 2*e*N.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label
from caseflow.operators.posts import words_by_day


def estimated_top(occurrences: DataFrame, k: int, error: float) -> DataFrame:
    """(day_date, word) occurrences to up to k words per day with ``count_estimate``."""
    tracked = max(k, math.ceil(3.5 / error))
    top = occurrences.groupBy("day_date").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select("day_date", F.inline("top").alias("word", "count_estimate"))


def approx_top_words(posts: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """Per UTC day, up to k words with estimated counts, within ``error`` times the day's words."""
    return estimated_top(words_by_day(posts), k, error).select(
        day_label("day_date").alias("day"), "word", "count_estimate")
