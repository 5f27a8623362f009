"""Watching the post stream for countries whose hourly post volume jumps.

Each batch adds its posts per hour and country to a small table, then publishes anew
the days they bear on: a post counts in its own hour and in the baseline of the next
24, so a late one corrects rows that were published before. Both tables grow with hours
and countries, not with posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import utc_date
from caseflow.operators.posts import located_posts
from caseflow.sources import warehouse
from caseflow.sources.posts import MESSAGE_KEY, parse_messages
from caseflow.streaming.posts import COUNTED_SCHEMA, first_time, remember

_HOUR = 3600
HOURS_SCHEMA = "hour timestamp, code string, posts long, day date, batch_id long"
SURGE_SCHEMA = "hour timestamp, code string, posts long, posts_before long, surge boolean, day date"


def hourly_posts(posts: DataFrame) -> DataFrame:
    """Located posts per UTC hour and upper-cased country code."""
    seconds = F.unix_seconds("ts")
    return (located_posts(posts)
            .groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_HOUR))).alias("hour"),
                     F.upper("country_code").alias("code"))
            .agg(F.count("*").alias("posts")))


def surges(hours: DataFrame, least: int = 5, factor: int = 3) -> DataFrame:
    """Beside each hour's ``posts`` of a code those of the 24 hours before, and whether it is a surge.

    A surge has at least ``least`` posts and more than ``factor`` times the hourly mean
    of the 24 hours before, so a code's first busy hour is one. All in whole numbers.
    """
    day_before = Window.partitionBy("code").orderBy(F.unix_seconds("hour")).rangeBetween(-24 * _HOUR, -_HOUR)
    before = hours.withColumn("posts_before", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
    surge = (F.col("posts") >= least) & (24 * F.col("posts") > factor * F.col("posts_before"))
    return before.select("hour", "code", "posts", "posts_before", surge.alias("surge"))


def surge_writer(hours_table: str, surge_table: str, counted: str, least: int = 5, factor: int = 3):
    """``foreachBatch`` function that keeps ``surge_table`` right for all posts so far.

    Every step replaces what an interrupted run of the same batch wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        posts = batch.where(F.col("reason").isNull()).select(*MESSAGE_KEY, "ts", "country_code").distinct().checkpoint()
        fresh = first_time(posts, batch_id, counted)
        added = hourly_posts(fresh).withColumns({"day": utc_date("hour"), "batch_id": F.lit(batch_id).cast("bigint")})
        (added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(hours_table))
        remember(fresh, batch_id, counted)
        stored = spark.read.schema(HOURS_SCHEMA).parquet(hours_table)
        days = {row.day for row in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()}
        days |= {day + dt.timedelta(days=1) for day in days}
        if not days:
            return
        needed = stored.where(F.col("day").isin(days | {day - dt.timedelta(days=1) for day in days}))
        totals = needed.groupBy("hour", "code").agg(F.sum("posts").alias("posts"))
        (surges(totals, least, factor).withColumn("day", utc_date("hour")).where(F.col("day").isin(days))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(surge_table))
    return write


def start_surge_watch(messages: DataFrame, hours_table: str, surge_table: str, checkpoint: str, least: int = 5,
                      factor: int = 3, available_now: bool = True, processing_time: str = "60 seconds"):
    """Start keeping ``surge_table`` current from the post stream; returns the query."""
    counted = f"{checkpoint.rstrip('/')}-counted"
    spark = messages.sparkSession
    warehouse.ensure_table(spark, counted, COUNTED_SCHEMA, ["range", "batch_id"])
    warehouse.ensure_table(spark, hours_table, HOURS_SCHEMA, ["day", "batch_id"])
    warehouse.ensure_table(spark, surge_table, SURGE_SCHEMA)
    writer = (parse_messages(messages).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(surge_writer(hours_table, surge_table, counted, least, factor)))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time)).start()


def read_surges(spark: SparkSession, surge_table: str) -> DataFrame:
    """The published table: one row for each hour and code with posts."""
    return spark.read.schema(SURGE_SCHEMA).parquet(surge_table).drop("day")
