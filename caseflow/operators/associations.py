"""What words go with: the countries that use them, and the days with many new cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import tokens

_STEP = 10**6


def _fraction_digits(part: str, whole: str, groups: int = 4) -> list[Column]:
    """``part / whole`` as whole numbers that sort as the exact fraction does.

    Long division in groups of six decimal digits. Different fractions of numbers below
    a trillion differ within four groups, and equal ones have equal digits.
    """
    digits, rest = [], F.col(part)
    for _ in range(groups):
        digits.append(F.round((rest * _STEP - F.pmod(rest * _STEP, F.col(whole))) / F.col(whole)))
        rest = F.pmod(rest * _STEP, F.col(whole))
    return digits


def signature_words(posts: DataFrame, k: int = 20, least: int = 5) -> DataFrame:
    """Per upper-cased country code, the ``k`` words most typical of its posts.

    ``posts`` has one row per post with its key, ``country_code`` and ``text``. A word
    counts once a post. Its lift is its share of the country's posts over its share of
    all located posts; words with fewer than ``least`` posts of the country, or no lift
    above 1, are left out. Equal lifts go to more posts, then to the first word.

    Posts are reduced to counts per country and word before any of them meet, so
    neither a busy country nor a common word gathers its posts in one task.
    """
    located = posts.where(F.col("country_code") != "").select(
        F.upper("country_code").alias("code"), F.array_distinct(tokens("text")).alias("words"))
    # A NULL word carries the post itself, so one pass counts posts and words.
    with_post = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("words", F.array().cast("array<string>")))
    counts = located.select("code", F.explode(with_post).alias("word")).groupBy("code", "word").agg(F.count("*").alias("posts"))
    # One row for each country code.
    sizes = counts.where("word IS NULL").select("code", F.col("posts").alias("size"), F.sum("posts").over(
        Window.partitionBy(F.lit(1))).alias("everyone"))
    wide = F.lit(1).cast("decimal(19,0)")
    typical = (counts.where("word IS NOT NULL")
               .withColumn("posts_everywhere", F.sum("posts").over(Window.partitionBy("word")))
               .where(F.col("posts") >= least).join(sizes, "code")
               .where(wide * F.col("posts") * F.col("everyone") > wide * F.col("posts_everywhere") * F.col("size")))
    order = [d.desc() for d in _fraction_digits("posts", "posts_everywhere")]
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order, F.desc("posts"), "word"))
    lift = (F.col("posts") / F.col("posts_everywhere")) / (F.col("size") / F.col("everyone"))
    return typical.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "code", "rank", "word", "posts", "posts_everywhere", lift.alias("lift"))


def words_tracking(word_counts: DataFrame, daily_cases: DataFrame, least_days: int = 10) -> DataFrame:
    """How closely each word's daily share of all words follows the worldwide new cases.

    ``word_counts`` has ``day_date``, ``word`` and ``count``; ``daily_cases`` has ``day_date``
    and ``new_cases``, one row a day, and only days in both are used. A word needs
    ``least_days`` of them. The Pearson correlation covers all these days, those without
    the word too: sums over the days that have it are enough, since an absent day adds
    nothing to them. It is NULL for fewer than 3 days or where either side never changes.
    """
    days = word_counts.groupBy("day_date").agg(F.sum("count").alias("total")).join(
        daily_cases.where("new_cases IS NOT NULL"), "day_date")
    everything = Window.partitionBy(F.lit(1))  # one row for each day
    days = days.select("day_date", "total", F.count("*").over(everything).alias("n"),
                       (F.col("new_cases") - F.avg("new_cases").over(everything)).alias("excess"),
                       (F.min("new_cases").over(everything) < F.max("new_cases").over(everything)).alias("cases_change"))
    days = days.withColumn("spread", F.sum(F.col("excess") * F.col("excess")).over(everything))
    share = F.col("count") / F.col("total")
    sums = word_counts.join(F.broadcast(days), "day_date").groupBy("word").agg(
        F.count("*").cast("int").alias("days"), F.sum("count").alias("occurrences"), F.sum(share * F.col("excess")).alias("together"),
        F.sum(share).alias("sum"), F.sum(share * share).alias("squares"), F.min(share).alias("low"), F.max(share).alias("high"),
        *[F.first(c).alias(c) for c in ("n", "spread", "cases_change")])
    changes = F.col("cases_change") & ((F.col("days") < F.col("n")) | (F.col("low") < F.col("high")))
    variance = F.col("squares") - F.col("sum") * F.col("sum") / F.col("n")
    correlation = F.when((F.col("n") >= 3) & changes & (variance > 0), F.col("together") / F.sqrt(variance * F.col("spread")))
    return sums.where(F.col("days") >= least_days).select(
        "word", "days", "occurrences", correlation.alias("correlation"))
