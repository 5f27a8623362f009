"""Batch queries over the post topic.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected. Messages are de-duplicated by
(msg_partition, msg_offset) once, right after the payload is parsed, so the
shuffle carries only the parsed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import parse_run_date
from caseflow.operators import arrival, heavy_hitters, volume
from caseflow.operators import posts as ops
from caseflow.session import work_folder
from caseflow.sources import posts as src
from caseflow.sources.tables import post_messages
from caseflow.sources.warehouse import ensure_table

# Fields the word and place queries keep through de-duplication.
TEXT = ["ts", "text"]
PLACE = ["ts", "country_code"]

# Queries of this module that take (spark, data folder) and nothing else.
QUERY_NAMES = (
    "post_ingest", "post_quarantine", "located_posts", "post_tokens", "word_frequency",
    "daily_word_counts_batch", "daily_top_words", "rising_words", "approx_top_words",
    "minute_global_counts", "minute_country_counts", "minute_post_counts_batch",
    "daily_post_totals", "daily_country_post_counts", "daily_vocabulary_size",
    "approx_daily_vocabulary", "minute_volume_quantiles", "late_post_audit",
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _raw(spark: SparkSession, data_dir: str, where: Column | None) -> DataFrame:
    raw = post_messages(spark, data_dir)
    return raw if where is None else raw.where(where)


def classified_messages(spark: SparkSession, data_dir: str, where: Column | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """Every distinct post-topic record with the chosen fields (see ``distinct_messages``).

    ``where`` filters the raw records before parsing and de-duplication
    (copies of a record are identical, so this is safe), which lets a
    predicate on ``ts`` or the partition reach the Parquet scan.
    """
    return src.distinct_messages(_raw(spark, data_dir, where), columns)


def posts(spark: SparkSession, data_dir: str, where: Column | None = None,
          columns: list[str] | None = None) -> DataFrame:
    """Distinct valid posts with the chosen fields; ``where`` filters raw records first.

    Naming only the fields a query uses keeps the de-duplication shuffle
    narrow: counting minutes, for one, never moves the post text.
    """
    return src.distinct_posts(_raw(spark, data_dir, where), columns)


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts, one per distinct message with a valid payload.

    One pass over the messages stores both kinds in a fresh folder under the checkpoint
    root: posts in ``kind=post``, and invalid payloads with their reason in ``kind=quarantined``.
    """
    folder = work_folder(spark, "posts")
    kind = F.when(F.col("reason").isNull(), "post").otherwise("quarantined")
    messages = classified_messages(spark, data_dir).withColumn("kind", kind)
    messages.write.partitionBy("kind").parquet(folder)
    return src.valid_posts(spark.read.schema(messages.schema).parquet(folder).where(F.col("kind") == "post"))


def post_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Distinct messages whose payload is not a valid post, with the reason.

    The rows are written to their own table (a fresh folder under the
    checkpoint root unless ``table`` is given) and read back from it. Messages that
    ``table`` already holds are not added again.
    """
    target = table or work_folder(spark, "quarantine")
    rows = src.quarantined(classified_messages(spark, data_dir, columns=["ts", "payload", "reason"]))
    if table is not None:
        ensure_table(spark, target, QUARANTINE_SCHEMA, by=())
        held = spark.read.schema(QUARANTINE_SCHEMA).parquet(target)
        rows = rows.join(held, src.MESSAGE_KEY, "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(target)


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a country code, the code exactly as written."""
    return ops.located_posts(posts(spark, data_dir, columns=["ts", "country_code"]))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence of every post."""
    return ops.post_tokens(posts(spark, data_dir, columns=["text"]))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all posts."""
    return ops.word_frequency(posts(spark, data_dir, columns=["text"]))


def daily_word_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per UTC day, computed in one batch (the streaming job's result)."""
    return ops.daily_word_counts(posts(spark, data_dir, columns=TEXT)).select("count", "word", "day")


def daily_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each UTC day."""
    return ops.top_words(ops.daily_word_counts(posts(spark, data_dir, columns=TEXT)), k)


def rising_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k words of each day whose count grew most over the day before."""
    return ops.rising_words(posts(spark, data_dir, columns=TEXT), k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20,
                     error: float = 0.001) -> DataFrame:
    """Approximate top-k words per UTC day from bounded per-task summaries."""
    return heavy_hitters.approx_top_words(posts(spark, data_dir, columns=TEXT), k, error)


def minute_global_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC minute."""
    return ops.minute_global_counts(posts(spark, data_dir, columns=["ts"]))


def minute_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located posts per UTC minute and raw country code."""
    return ops.minute_country_counts(posts(spark, data_dir, columns=PLACE))


def minute_post_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count-log rows the stream job would publish, computed in one batch."""
    return ops.minute_count_log(posts(spark, data_dir, columns=PLACE))


def daily_post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: posts, located, unlocated and unreadable messages."""
    return ops.daily_post_totals(
        classified_messages(spark, data_dir, columns=["ts", "country_code", "reason"]))


def daily_country_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located posts per UTC day and case-folded country code."""
    return ops.daily_country_post_counts(posts(spark, data_dir, columns=PLACE))


def daily_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: posts, word occurrences and distinct words."""
    return ops.daily_vocabulary_size(posts(spark, data_dir, columns=TEXT))


def approx_daily_vocabulary(spark: SparkSession, data_dir: str,
                            relative_error: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of the number of distinct words.

    Distinct counts do not change with repeated messages, so the valid
    messages are read without the de-duplication shuffle.
    """
    valid = src.valid_posts(src.parse_messages(post_messages(spark, data_dir)))
    return ops.approx_daily_vocabulary(valid, relative_error)


def minute_volume_quantiles(spark: SparkSession, data_dir: str, first_day: str = "02-01-2021",
                            last_day: str = "02-28-2021") -> DataFrame:
    """p50/p95/p99 posts per minute for each UTC day of a range (``MM-dd-yyyy``)."""
    counts = ops.minute_global_counts(posts(spark, data_dir, columns=["ts"]))
    return volume.minute_volume_quantiles(spark, counts, parse_run_date(first_day),
                                          parse_run_date(last_day))


def late_post_audit(spark: SparkSession, data_dir: str, threshold_minutes: int = 10) -> DataFrame:
    """Per UTC day: distinct messages, late ones, and the largest lag in seconds."""
    messages = (post_messages(spark, data_dir).select("msg_partition", "msg_offset", "ts")
                .where(F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull())
                .distinct())
    return arrival.late_message_audit(messages, threshold_minutes * 60)
