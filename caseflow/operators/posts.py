"""Counting posts and words.

Inputs are posts as produced by :mod:`caseflow.sources.posts`: one row per
distinct valid message with ``ts``, ``text`` and ``country_code``. All counts
group on small keys (day, minute, code, word), so Spark's partial
aggregation absorbs hot keys such as the most common words, the global key
or the busiest country before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, minute_start, utc_date
from caseflow.functions.text import tokens


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``day_date`` (UTC DATE of ``ts``) and ``day`` (its ``MM-dd-yyyy`` label)."""
    return df.withColumn("day_date", utc_date(ts)).withColumn("day", day_label("day_date"))


def located_posts(posts: DataFrame) -> DataFrame:
    """Posts that carry a country code, with the code exactly as written."""
    return (posts.where(F.col("country_code").isNotNull())
            .select("msg_partition", "msg_offset", "ts", "country_code"))


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per word occurrence, with its 0-based position in the message."""
    return posts.select(
        "msg_partition", "msg_offset",
        F.posexplode(tokens("text")).alias("pos", "word"),
    ).select("msg_partition", "msg_offset", F.col("pos").cast("int").alias("pos"), "word")


def words_by_day(posts: DataFrame) -> DataFrame:
    """``day_date``, ``day`` and ``word`` for every word occurrence."""
    return with_day(posts).select("day_date", "day", F.explode(tokens("text")).alias("word"))


def word_frequency(posts: DataFrame) -> DataFrame:
    """Occurrences of each word over all posts, whatever the day."""
    return (posts.select(F.explode(tokens("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def daily_word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each word per UTC day: ``count``, ``word``, ``day`` (plus ``day_date``)."""
    return (words_by_day(posts).groupBy("day_date", "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("count", "word", day_label("day_date").alias("day"), "day_date"))


def top_words(word_counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words of each day, ties by word, ranked from 1.

    Ranking with ``row_number() <= k`` lets Spark cut every day to k rows per
    task before the shuffle by day, so no task ever sorts a whole day's
    vocabulary.
    """
    order = Window.partitionBy("day_date").orderBy(F.col("count").desc(), F.col("word").asc())
    return (word_counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "word", "count"))


def rising_words(posts: DataFrame, k: int) -> DataFrame:
    """Per day, the k words whose count gained most over the calendar day before.

    Every word occurrence counts once for its own day and once, as
    "previous", for the day after, so one aggregation yields both counts of a
    (day, word) without joining the counts to themselves.
    """
    shifted = words_by_day(posts).select(
        "word", F.explode(F.array(
            F.struct(F.col("day_date").alias("day_date"), F.lit(1).alias("now"), F.lit(0).alias("before")),
            F.struct(F.date_add("day_date", 1).alias("day_date"), F.lit(0).alias("now"),
                     F.lit(1).alias("before")))).alias("s"))
    both = (shifted.groupBy(F.col("s.day_date").alias("day_date"), "word")
            .agg(F.sum("s.now").cast("bigint").alias("count"),
                 F.sum("s.before").cast("bigint").alias("previous")))
    gains = (both.where(F.col("count") > 0)
             .withColumn("gain", F.col("count") - F.col("previous"))
             .where(F.col("gain") > 0))
    order = Window.partitionBy("day_date").orderBy(F.col("gain").desc(), F.col("word").asc())
    return (gains.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(day_label("day_date").alias("day"), F.col("rank").cast("int").alias("rank"), "word",
                    "count", "previous", "gain"))


def minute_global_counts(posts: DataFrame) -> DataFrame:
    """Posts per UTC minute, located or not."""
    return (posts.groupBy(minute_start("ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("posts")))


def minute_country_counts(posts: DataFrame) -> DataFrame:
    """Located posts per UTC minute and country code exactly as written."""
    return (located_posts(posts)
            .groupBy(minute_start("ts").alias("minute"), "country_code")
            .agg(F.count(F.lit(1)).alias("posts")))


def minute_count_log(posts: DataFrame) -> DataFrame:
    """Count-log rows for a set of posts, as the stream job publishes them.

    One row per minute and raw country code (so ``US`` and ``us`` give two
    rows, both keyed ``us``) plus one ``global`` row per minute; ``value`` is
    the count as decimal text. Counts are never 0 here. Both kinds of rows
    come from one aggregation over grouping sets, so posts are read once.
    """
    minute = minute_start("ts").alias("timestamp")
    per_code = posts.select(minute, "country_code").groupingSets(
        [["timestamp", "country_code"], ["timestamp"]], "timestamp", "country_code"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping("country_code").alias("all_codes"))
    key = F.when(F.col("all_codes") == 1, F.lit("global")).otherwise(F.lower("country_code"))
    located = F.col("country_code").isNotNull() | (F.col("all_codes") == 1)
    return (per_code.where(located & (F.col("n") > 0))
            .select("timestamp", key.alias("key"), F.col("n").cast("string").alias("value")))


def daily_post_totals(classified: DataFrame) -> DataFrame:
    """Per UTC day: valid posts, located, unlocated, and invalid messages."""
    valid = F.col("reason").isNull()
    return (classified.groupBy(utc_date("ts").alias("day_date")).agg(
        F.count(F.when(valid, 1)).alias("posts"),
        F.count(F.when(valid & F.col("country_code").isNotNull(), 1)).alias("located"),
        F.count(F.when(~valid, 1)).alias("invalid"))
        .select(day_label("day_date").alias("day"), "posts", "located",
                (F.col("posts") - F.col("located")).alias("unlocated"), "invalid")
        .where((F.col("posts") + F.col("invalid")) > 0))


def daily_country_post_counts(posts: DataFrame) -> DataFrame:
    """Located posts per UTC day and upper-cased country code."""
    return (located_posts(posts)
            .groupBy(utc_date("ts").alias("day_date"), F.upper("country_code").alias("code"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .select(day_label("day_date").alias("day"), "code", "posts"))


def daily_vocabulary_size(posts: DataFrame) -> DataFrame:
    """Per UTC day: posts, word occurrences, and distinct words.

    One pass: each post's first word (or a NULL word, for a post without
    words) carries the post and its number of words, then counts per
    (day, word) roll up to the day.
    """
    # Words and their number are computed per post before the explode, so the
    # tokenizer runs once per post, not once per word.
    with_words = with_day(posts).select("day_date", tokens("text").alias("words"))
    counted = with_words.select(
        "day_date", "words",
        F.when(F.col("words").isNotNull(), F.size("words")).otherwise(0).alias("n"))
    per_post = counted.select("day_date", "n", F.posexplode_outer("words").alias("pos", "word"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_word = per_post.groupBy("day_date", "word").agg(
        F.sum(F.when(first, 1).otherwise(0)).alias("posts"),
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("tokens"))
    return (per_word.groupBy("day_date").agg(
        F.sum("posts").cast("bigint").alias("posts"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.count("word").cast("bigint").alias("words"))
        .select(day_label("day_date").alias("day"), "posts", "tokens", "words"))


def approx_daily_vocabulary(posts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog estimate of the number of distinct words.

    Repeated messages cannot change a distinct count, so this needs no
    de-duplication shuffle; each task keeps one small sketch per day.
    """
    return (posts.select(utc_date("ts").alias("day_date"), F.explode_outer(tokens("text")).alias("word"))
            .groupBy("day_date")
            .agg(F.approx_count_distinct("word", relative_error).cast("bigint").alias("words_estimate"))
            .select(day_label("day_date").alias("day"), "words_estimate"))
