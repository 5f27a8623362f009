"""Per-minute post volume statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, utc_date

MINUTES_PER_DAY = 1440


def minute_grid(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every UTC minute of the days from ``first_day`` through ``last_day``: ``minute``."""
    n_days = (last_day - first_day).days + 1
    start = int(dt.datetime(first_day.year, first_day.month, first_day.day,
                            tzinfo=dt.timezone.utc).timestamp())
    return spark.range(n_days * MINUTES_PER_DAY).select(
        F.timestamp_seconds(F.lit(start) + F.col("id") * 60).alias("minute"))


def minute_volume_quantiles(spark: SparkSession, minute_counts: DataFrame, first_day: dt.date,
                            last_day: dt.date, accuracy: int = 10_000) -> DataFrame:
    """p50, p95 and p99 of the 1,440 per-minute post counts of each day.

    Minutes without posts count as 0. ``percentile_approx`` keeps a bounded
    sketch per day; with ``accuracy`` above 1,440 its rank error is well under
    one position, and it always returns one of the observed values.
    """
    grid = minute_grid(spark, first_day, last_day)
    filled = (grid.join(minute_counts.select("minute", "posts"), "minute", "left")
              .select(utc_date("minute").alias("day_date"),
                      F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))
    q = F.percentile_approx("posts", [0.5, 0.95, 0.99], accuracy)
    return (filled.groupBy("day_date").agg(q.alias("q"))
            .select(day_label("day_date").alias("day"),
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"),
                    F.col("q")[2].cast("bigint").alias("p99")))
