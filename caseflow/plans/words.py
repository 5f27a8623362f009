"""Batch repair of the daily word table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import label_of, parse_run_date, utc_midnight
from caseflow.operators import posts as ops
from caseflow.plans.posts import posts
from caseflow.sources import warehouse


def day_labels(first_day: str, last_day: str) -> list[str]:
    """``MM-dd-yyyy`` labels of every day from ``first_day`` through ``last_day``."""
    first, last = parse_run_date(first_day), parse_run_date(last_day)
    return [label_of(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]


def repair_word_days(spark: SparkSession, data_dir: str, word_table: str,
                     days: list[str]) -> DataFrame:
    """Recount words for the listed UTC days and replace those whole days in the word table.

    Counts are those of the streaming word count, without any lateness
    limit. A listed day ends up holding exactly its recount (no rows when it
    had no messages); other days stay as they were. Returns the word table.
    """
    listed = spark.createDataFrame([(d,) for d in days], "day string")
    dates = [parse_run_date(d) for d in days] or [dt.date(1970, 1, 1)]
    window = (F.col("ts") >= F.lit(utc_midnight(min(dates)))) & (
        F.col("ts") < F.lit(utc_midnight(max(dates) + dt.timedelta(days=1))))
    recount = (ops.daily_word_counts(posts(spark, data_dir, window, ["ts", "text"]))
               .join(listed, "day", "left_semi")
               .select("count", "word", "day"))
    staged = warehouse.stage(spark, recount, warehouse.WORD_SCHEMA, "word-repair")
    warehouse.replace_days(staged, word_table, warehouse.WORD_SCHEMA)
    # Listed days without a single recounted word must end up empty; dynamic
    # overwrite only replaces days present in the data, so clear them one by one.
    present = {row.day for row in staged.select("day").distinct().collect()}
    empty = spark.createDataFrame([], "count bigint, word string")
    for label in days:
        if label not in present:
            empty.write.mode("overwrite").parquet(f"{word_table}/day={label}")
    return warehouse.read_table(spark, word_table, warehouse.WORD_SCHEMA)


def daily_word_counts_repair(spark: SparkSession, data_dir: str, word_table: str,
                             first_day: str = "02-01-2021",
                             last_day: str = "02-28-2021") -> DataFrame:
    """Recount and replace a range of days in the word table."""
    return repair_word_days(spark, data_dir, word_table, day_labels(first_day, last_day))
