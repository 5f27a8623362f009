"""Reading the count topic and the stored count log: partial per-minute post counts keyed by country code."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import label_of, utc_midnight
from caseflow.sources.day_totals import read_day_totals

COUNT_LOG_SCHEMA = "timestamp timestamp, key string, value string, day string, batch_id long"


class Topic(NamedTuple):
    """A broker topic that holds the count log. Needs the spark-sql-kafka connector on the classpath."""

    servers: str
    name: str

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_options(self, start: dt.datetime, end: dt.datetime) -> dict[str, str]:
        """Bounds by record time, which the broker looks up on every partition."""
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name,
                "startingTimestamp": str(round(start.timestamp() * 1000)),
                "endingTimestamp": str(round(end.timestamp() * 1000))}


class CompactedLog(NamedTuple):
    """A folder that holds one count per minute and key, as :mod:`caseflow.streaming.compaction` keeps it."""

    path: str


COMPACTED_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("day", T.StringType()),
])


def read_compacted_log(spark: SparkSession, log: CompactedLog, days: Iterable[str] | None = None) -> DataFrame:
    """The compacted log (of ``days`` only, if given) as ``timestamp``, ``key`` and decimal text ``value``."""
    return (read_day_totals(spark, log.path, COMPACTED_SCHEMA, days)
            .select("timestamp", "key", F.col("value").cast("string").alias("value")))


def read_count_log(spark: SparkSession, path: str) -> DataFrame:
    """Every row the post stream published, with its day and the batch that published it."""
    return spark.read.schema(COUNT_LOG_SCHEMA).parquet(path)


def count_records(spark: SparkSession, count_log: str | Topic | CompactedLog, first: dt.date, last: dt.date) -> DataFrame:
    """The log's counts from ``first`` through ``last`` as ``ts``, ``msg_key`` and ``msg_value``.

    Of a log in files only these days' folders are read. In a topic a record's time is
    when it was sent.
    """
    if isinstance(count_log, Topic):
        options = count_log.read_options(utc_midnight(first), utc_midnight(last + dt.timedelta(days=1)))
        log = spark.read.format("kafka").options(**options).load().select(
            "timestamp", F.col("key").cast("string"), F.col("value").cast("string"))
    else:
        days = [label_of(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
        log = (read_compacted_log(spark, count_log, days) if isinstance(count_log, CompactedLog)
               else read_count_log(spark, count_log).where(F.col("day").isin(days)))
    return log.select(F.col("timestamp").alias("ts"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def day_scan(count_messages: DataFrame, day: dt.date, end: dt.datetime | None = None,
             partitions: Iterable[int] | None = None) -> DataFrame:
    """One UTC day of the count topic by record time, as key and value text.

    Keeps records with ``ts`` from 00:00 of ``day`` up to, not including,
    ``end`` (default: the next midnight), in the listed topic partitions
    (default: all). Every record is its own row, so retried sends appear
    twice. The bounds are plain column predicates, so they reach the scan.
    """
    start = utc_midnight(day)
    stop = end if end is not None else start + dt.timedelta(days=1)
    rows = count_messages.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop)))
    if partitions is not None:
        rows = rows.where(F.col("msg_partition").isin(list(partitions)))
    return rows.select(
        "msg_partition", "msg_offset",
        F.col("ts").alias("timestamp"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    )
