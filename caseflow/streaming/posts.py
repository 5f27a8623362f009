"""Streaming jobs over the post topic.

Messages are parsed row by row, then de-duplicated by (msg_partition,
msg_offset) with bounded state: the watermark trails the largest record time
seen by the lateness allowance, and the de-duplication key includes the
message's UTC day window, so a day's keys are forgotten once the watermark
passes the end of that day. A message is dropped as late only when its whole
day ended more than the allowance before the latest record time of earlier
batches.

Word totals are a streaming aggregation per (day window, word) in update
mode; each batch's changed totals are merged into the day-partitioned word
table, rewriting only the touched days. Per-minute post counts keep no stream
state and no watermark, so a post counts however late it arrives: the keys of
counted messages are stored in slices by topic partition, offset range and batch,
and a batch is compared only with the ranges it touches. Each batch's counts are
its own slice of the count log, so a replayed batch replaces its slice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import day_label, utc_date
from caseflow.functions.text import tokens
from caseflow.operators.posts import minute_count_log
from caseflow.sources import warehouse
from caseflow.sources.count_log import Topic
from caseflow.sources.posts import MESSAGE_KEY, parse_messages

DEFAULT_LATENESS = "48 hours"

OFFSETS_PER_RANGE = 1 << 20

COUNTED_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("range", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def distinct_message_stream(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Parsed messages, each (msg_partition, msg_offset) once, with its UTC ``day`` window."""
    # The watermark is set on a copy of ts that is dropped once the day
    # window is derived from it, so the window is the stream's only event-time
    # column and state expires by the end of the day.
    return (parse_messages(messages)
            .withColumn("event_time", F.col("ts"))
            .withWatermark("event_time", lateness)
            .withColumn("day", F.window("event_time", "1 day"))
            .drop("event_time")
            .dropDuplicates([*MESSAGE_KEY, "day"]))


def word_total_updates(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Running word totals per UTC day; in update mode each batch emits the changed ones."""
    words = (distinct_message_stream(messages, lateness)
             .where(F.col("reason").isNull())
             .select("day", F.explode(tokens("text")).alias("word")))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))


def _labelled(updates: DataFrame) -> DataFrame:
    return updates.select(F.col("count").cast("bigint").alias("count"), "word",
                          day_label(utc_date(F.col("day.start"))).alias("day"))


def word_table_writer(word_table: str, updates_log: str | None = None):
    """``foreachBatch`` function merging a batch's changed totals into the word table.

    When ``updates_log`` is given, each batch's changed totals are also kept
    there under their batch id (a replay replaces its own slice).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The merge reads the batch several times; each re-run of a stateful
        # batch would redo its state updates, so the batch is checkpointed to
        # the shared checkpoint folder once and read from there.
        rows = _labelled(batch).checkpoint(eager=True)
        warehouse.upsert_days(spark, rows, word_table, warehouse.WORD_SCHEMA, ["day", "word"])
        if updates_log is not None:
            (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{updates_log}/batch_id={batch_id}"))
    return write


def first_time(batch: DataFrame, batch_id: int, counted: str) -> DataFrame:
    """Rows of the batch whose message no other batch has counted.

    Only the stored offset ranges that the batch touches are listed and read; their
    number is the number of offsets in the batch over ``OFFSETS_PER_RANGE``, at most.
    """
    touched = sorted(row.range for row in batch.select(_offset_range()).distinct().collect())
    try:
        earlier = (batch.sparkSession.read.schema(COUNTED_SCHEMA).option("basePath", counted)
                   .parquet(f"{counted}/range={{{','.join(touched)}}}").where(F.col("batch_id") != batch_id))
    except AnalysisException:  # none of these ranges has been counted yet
        return batch
    return batch.join(earlier.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")


def remember(fresh: DataFrame, batch_id: int, counted: str) -> None:
    """Store the keys of messages that the batch has counted, for :func:`first_time`."""
    (fresh.select(*MESSAGE_KEY, _offset_range(), F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("range", "batch_id").parquet(counted))


def _offset_range() -> Column:
    """Topic partition and offset range of a message, as a folder name."""
    return F.concat_ws("-", "msg_partition", F.floor(F.col("msg_offset") / OFFSETS_PER_RANGE)).alias("range")


def publish_counts(rows: DataFrame, batch_id: int, count_log: str | Topic) -> None:
    """Add a batch's counts to the log.

    A log of files keeps each day apart, and in it each batch, so a replayed batch
    replaces what it wrote before. In a topic a replayed batch stands twice.
    """
    if isinstance(count_log, Topic):
        rows.select("key", "value").write.format("kafka").options(**count_log.write_options()).save()
        return
    (rows.withColumns({"day": day_label(utc_date("timestamp")), "batch_id": F.lit(batch_id).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(count_log))


def set_aside(messages: DataFrame, batch_id: int, quarantine: str) -> None:
    """Store a batch's invalid payloads with their reasons; a replayed batch replaces them."""
    (messages.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "ts", "payload", "reason")
     .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))


def count_log_writer(count_log: str | Topic, counted: str, quarantine: str | None = None):
    """``foreachBatch`` function publishing a batch's per-minute counts to the count log.

    The keys of counted messages go to ``counted`` and invalid payloads to
    ``quarantine``, each as a slice of its batch, which a replay replaces. A batch is
    parsed once, and keeps only keys, times and codes of valid posts, never their text.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(*MESSAGE_KEY, "ts", "country_code", "reason", "payload").distinct().checkpoint()
        fresh = first_time(parsed, batch_id, counted)
        publish_counts(minute_count_log(fresh.where(F.col("reason").isNull())), batch_id, count_log)
        if quarantine is not None:
            set_aside(fresh, batch_id, quarantine)
        remember(fresh, batch_id, counted)
    return write


def start_word_counts(messages: DataFrame, word_table: str, checkpoint: str,
                      lateness: str = DEFAULT_LATENESS, updates_log: str | None = None,
                      available_now: bool = True, processing_time: str | None = None,
                      query_name: str | None = None):
    """Start the streaming word count into ``word_table``; returns the query."""
    writer = (word_total_updates(messages, lateness).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(word_table_writer(word_table, updates_log)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "60 seconds"))
    return writer.start()


def start_minute_counts(messages: DataFrame, count_log: str | Topic, checkpoint: str, quarantine: str | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        query_name: str | None = None):
    """Start publishing per-minute post counts to ``count_log``; returns the query.

    The keys of counted messages are kept beside the stream's ``checkpoint``.
    """
    counted = f"{checkpoint.rstrip('/')}-counted"
    warehouse.ensure_table(messages.sparkSession, counted, COUNTED_SCHEMA, ["range", "batch_id"])
    writer = (parse_messages(messages).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(count_log_writer(count_log, counted, quarantine)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "60 seconds"))
    return writer.start()


def summed_count_log(count_log: DataFrame) -> DataFrame:
    """The count log summed per (timestamp, key), keeping sums above 0."""
    return (count_log.groupBy("timestamp", "key")
            .agg(F.sum(F.col("value").cast("bigint")).alias("value"))
            .where(F.col("value") > 0))
