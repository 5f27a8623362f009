"""Batch queries over the count topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.dates import parse_run_date
from caseflow.operators import cases, counts
from caseflow.plans.posts import posts
from caseflow.sources import count_log
from caseflow.sources.tables import count_messages, country_lookup

# Queries of this module that take (spark, data folder) and nothing else.
QUERY_NAMES = (
    "merge_partial_counts", "count_log_day_scan", "count_log_validation",
    "count_codes_without_country", "count_log_reconciliation",
)

# The day the registered example scan uses; any MM-dd-yyyy text works.
DEFAULT_SCAN_DAY = "02-15-2021"


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post totals per case-folded country code (``GLOBAL`` for all posts)."""
    return counts.merge_partial_counts(count_messages(spark, data_dir)).select("day", "code", "tweets")


def count_log_day_scan(spark: SparkSession, data_dir: str, day: str = DEFAULT_SCAN_DAY,
                       end: dt.datetime | None = None,
                       partitions: Iterable[int] | None = None) -> DataFrame:
    """One UTC day of count records as key and value text (optionally cut off / fewer partitions)."""
    return count_log.day_scan(count_messages(spark, data_dir), parse_run_date(day), end, partitions)


def count_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose value is not a strictly written whole number."""
    return counts.invalid_count_records(count_messages(spark, data_dir))


def count_codes_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts under codes that match no country of the lookup."""
    merged = counts.merge_partial_counts(count_messages(spark, data_dir))
    return counts.codes_without_country(merged, cases.country_level(country_lookup(spark, data_dir)))


def count_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and code, the count topic's total beside the posts actually received.

    ``GLOBAL`` compares against all valid posts of the day, a country code
    against the day's located posts with that code (case folded). A
    non-zero ``difference`` points at counts lost or published twice.
    """
    merged = counts.merge_partial_counts(count_messages(spark, data_dir))
    received = counts.posts_by_day_and_code(posts(spark, data_dir, columns=["ts", "country_code"]))
    return counts.reconcile(merged, received)
