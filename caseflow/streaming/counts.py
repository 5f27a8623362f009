"""Streaming daily post totals from the count topic.

Partial per-minute counts are summed per (UTC day, upper-cased key) by a
streaming aggregation in update mode, and each batch's changed totals are
merged into a day-partitioned table. No record is dropped for lateness, so
the aggregation has no watermark; its state holds one row per day and code,
which grows by a few hundred rows a day whatever the post volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import day_label, utc_date
from caseflow.functions.numbers import strict_integer
from caseflow.sources import warehouse

TOTALS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("tweets", T.LongType()),
    T.StructField("day", T.StringType()),
])


def daily_total_updates(count_records: DataFrame) -> DataFrame:
    """Running post totals per UTC day and upper-cased key."""
    return (count_records
            .select(utc_date("ts").alias("day_date"), F.upper("msg_key").alias("code"),
                    strict_integer("msg_value", "msg_value").alias("n"))
            .groupBy("day_date", "code").agg(F.sum("n").alias("tweets")))


def totals_table_writer(table: str):
    """``foreachBatch`` function merging changed totals into the day-partitioned table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Checkpointed once: the merge reads the batch several times.
        rows = batch.select("code", F.col("tweets").cast("bigint").alias("tweets"),
                            day_label("day_date").alias("day")).checkpoint(eager=True)
        warehouse.upsert_days(batch.sparkSession, rows, table, TOTALS_SCHEMA, ["day", "code"])
    return write


def start_daily_totals(count_records: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None):
    """Start keeping daily totals current in ``table``; returns the query."""
    writer = (daily_total_updates(count_records).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(totals_table_writer(table)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "60 seconds"))
    return writer.start()
