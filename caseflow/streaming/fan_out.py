"""One reading of the post stream for all of its outputs.

Every batch is read and parsed once. Its word counts, minute counts and invalid
payloads go to their own tables, each as a slice of that batch, and a ledger row
says how much the batch changed. The keys of its messages are stored last. A batch
that was stopped between two outputs is replayed whole and replaces its slices, so
outputs and ledger end as if it had run through.

A batch writes only the words it changed, not their whole day. Every
``BATCHES_PER_FOLD`` batches these changes are added to the day-partitioned word
table; until then :func:`read_word_counts` adds them while reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, utc_date
from caseflow.functions.text import tokens
from caseflow.operators.posts import minute_count_log
from caseflow.sources import warehouse
from caseflow.sources.day_totals import add_to_days, ensure_day_totals, newest_versions, read_day_totals
from caseflow.sources.posts import MESSAGE_KEY, parse_messages
from caseflow.streaming import posts as post_stream

# An hour of one-minute batches. Fixed, because stored changes are filed by it.
BATCHES_PER_FOLD = 60

CHANGES_SCHEMA = "count bigint, word string, day string, fold bigint, batch_id bigint"
LEDGER_FIGURES = ("messages", "invalid", "words", "changed_totals", "changed_minutes")


def _fold_of(batch_id: int) -> int:
    """The batch that adds this batch's words to the word table: the last of its group."""
    return batch_id - batch_id % BATCHES_PER_FOLD + BATCHES_PER_FOLD - 1


def _word_changes(spark: SparkSession, outputs: str, folds: list[int]) -> DataFrame:
    names = ",".join(str(fold) for fold in folds)
    try:
        return (spark.read.schema(CHANGES_SCHEMA).option("basePath", f"{outputs}/word_changes")
                .parquet(f"{outputs}/word_changes/fold={{{names}}}"))
    except AnalysisException:  # no batch of these groups held a word
        return spark.createDataFrame([], CHANGES_SCHEMA)


def _store_words(posts: DataFrame, outputs: str, batch_id: int) -> DataFrame:
    """Store the batch's occurrences of each word per UTC day, and return them as stored."""
    spark, fold = posts.sparkSession, _fold_of(batch_id)
    words = (posts.where(F.col("ts").isNotNull())
             .select(day_label(utc_date("ts")).alias("day"), F.explode(tokens("text")).alias("word"))
             .groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")))
    (words.withColumns({"fold": F.lit(fold).cast("bigint"), "batch_id": F.lit(batch_id).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fold", "batch_id", "day").parquet(f"{outputs}/word_changes"))
    changes = _word_changes(spark, outputs, [fold])
    if batch_id == fold:
        summed = changes.groupBy("day", "word").agg(F.sum("count").alias("count"))
        add_to_days(summed, f"{outputs}/words", warehouse.WORD_SCHEMA, ["day", "word"], "count", version=fold)
    return changes.where(F.col("batch_id") == batch_id)


def fan_out_writer(outputs: str):
    """``foreachBatch`` function feeding all outputs under the folder ``outputs`` from parsed messages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(*MESSAGE_KEY, "ts", "text", "country_code", "reason", "payload").distinct().checkpoint()
        fresh = post_stream.first_time(parsed, batch_id, f"{outputs}/counted")
        valid = fresh.where(F.col("reason").isNull())

        words = _store_words(valid, outputs, batch_id)
        minutes = minute_count_log(valid).checkpoint()
        post_stream.publish_counts(minutes, batch_id, f"{outputs}/count_log")
        post_stream.set_aside(fresh, batch_id, f"{outputs}/quarantine")

        figures = [
            fresh.agg(F.count(F.lit(1)).alias("messages"), F.count("reason").alias("invalid")),
            words.agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("changed_totals")),
            minutes.select("timestamp", "key").distinct().agg(F.count(F.lit(1)).alias("changed_minutes")),
        ]
        one_row = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures).agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in LEDGER_FIGURES])
        (one_row.where(F.col("messages") > 0)
         .write.mode("overwrite").parquet(f"{outputs}/ledger/batch_id={batch_id}"))
        post_stream.remember(fresh, batch_id, f"{outputs}/counted")
    return write


def start_fan_out(messages: DataFrame, outputs: str, checkpoint: str, available_now: bool = True,
                  processing_time: str = "60 seconds"):
    """Start feeding word totals, minute counts, invalid payloads and the ledger; returns the query.

    A message counts once however often and late it arrives, for its own day and minute.
    """
    spark = messages.sparkSession
    ensure_day_totals(spark, f"{outputs}/words", warehouse.WORD_SCHEMA)
    warehouse.ensure_table(spark, f"{outputs}/counted", post_stream.COUNTED_SCHEMA, ["range", "batch_id"])
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (parse_messages(messages).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(fan_out_writer(outputs)).trigger(**trigger).start())


def read_word_counts(spark: SparkSession, outputs: str) -> DataFrame:
    """Occurrences of each word per UTC day up to the last batch: ``count``, ``word``, ``day``."""
    table = f"{outputs}/words"
    versions = newest_versions(spark, table, warehouse.WORD_SCHEMA)
    last = max(versions.values(), default=-1)
    # The last fold may have been stopped with some days still to come, so a change
    # counts here unless its day has a version that holds it.
    folded = spark.createDataFrame(list(versions.items()), "day string, version bigint")
    pending = (_word_changes(spark, outputs, [last, last + BATCHES_PER_FOLD]).join(folded, "day", "left")
               .where(F.col("version").isNull() | (F.col("fold") > F.col("version"))))
    return (read_day_totals(spark, table, warehouse.WORD_SCHEMA)
            .unionByName(pending.select(*warehouse.WORD_SCHEMA.names))
            .groupBy("word", "day").agg(F.sum("count").alias("count"))
            .select(*warehouse.WORD_SCHEMA.names))


def read_ledger(spark: SparkSession, outputs: str) -> DataFrame:
    """One row per batch that brought new messages, with how much it changed in each output."""
    schema = ", ".join(f"{name} bigint" for name in (*LEDGER_FIGURES, "batch_id"))
    return spark.read.schema(schema).parquet(f"{outputs}/ledger").select("batch_id", *LEDGER_FIGURES)
