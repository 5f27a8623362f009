"""Batch queries on what the words of posts go with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import utc_midnight
from caseflow.operators import associations, cases, phrases
from caseflow.operators.posts import daily_word_counts
from caseflow.plans.posts import posts
from caseflow.sources.tables import case_snapshots

# Queries of this module that take (spark, data folder) and nothing else.
QUERY_NAMES = ("country_signature_words", "words_tracking_cases", "word_phrases")


def country_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set each country's posts apart from everyone else's."""
    return associations.signature_words(posts(spark, data_dir, columns=["country_code", "text"]))


def words_tracking_cases(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2021, 2, 1),
                         last: dt.date = dt.date(2021, 2, 28)) -> DataFrame:
    """The words whose daily use rises and falls with the world's new cases from ``first`` through ``last``."""
    in_days = (F.col("ts") >= F.lit(utc_midnight(first))) & (F.col("ts") < F.lit(utc_midnight(last + dt.timedelta(days=1))))
    words = daily_word_counts(posts(spark, data_dir, in_days, ["ts", "text"]))
    worldwide = (cases.country_deltas(case_snapshots(spark, data_dir)).where(F.col("day_date").between(first, last))
                 .groupBy("day_date").agg(F.sum("new_cases").alias("new_cases")))
    return associations.words_tracking(words, worldwide)


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases such as "stay home", whose words stand together far more often than by chance."""
    return phrases.word_phrases(posts(spark, data_dir, columns=["text"]))
