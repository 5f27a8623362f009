"""Analyses over stored daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, parse_day_label


def weekly_trend(reports: DataFrame) -> DataFrame:
    """Seven-day totals of new cases and posts per code, for each code and day present.

    Rows are first reduced to one per (code, day), so the window per code
    holds one row per reported day: a small, bounded group even for the
    worldwide code.
    """
    per_day = (reports.select("code", parse_day_label("day").alias("day_date"), "new_cases", "tweets")
               .groupBy("code", "day_date")
               .agg(F.sum("new_cases").alias("new_cases"), F.sum("tweets").alias("tweets")))
    week = (Window.partitionBy("code").orderBy(F.unix_date("day_date"))
            .rangeBetween(-6, 0))
    return per_day.select(
        "code", day_label("day_date").alias("day"),
        F.sum("new_cases").over(week).cast("bigint").alias("new_cases_7d"),
        F.sum("tweets").over(week).cast("bigint").alias("tweets_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_present"))


def posts_cases_correlation(reports: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per code: how many rows have known new cases, and the Pearson correlation of posts and new cases.

    NULL when fewer than ``min_rows`` rows or when either series is constant.
    """
    known = F.col("new_cases").isNotNull()
    x = F.when(known, F.col("tweets").cast("double"))
    y = F.when(known, F.col("new_cases").cast("double"))
    stats = reports.groupBy("code").agg(
        F.count(F.when(known, 1)).alias("n"),
        F.covar_samp(x, y).alias("cxy"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"))
    usable = (F.col("n") >= min_rows) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.col("cxy") / (F.sqrt("vx") * F.sqrt("vy"))
    return stats.select("code", F.col("n").cast("bigint").alias("n"),
                        F.when(usable, r).alias("correlation"))


def report_table_audit(reports: DataFrame) -> DataFrame:
    """Per stored report day: rows, worldwide rows, repeated rows, and how far the
    worldwide row's cases, new cases and population are from the sums of the
    country rows as stored (0 when consistent; NULL when either side is NULL).
    """
    cols = reports.columns
    copies = reports.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    is_global = F.col("code") == "glo"

    def total(column: str, world: bool):
        pick = is_global if world else ~is_global
        return F.sum(F.when(pick, F.col(column) * F.col("copies")))

    per_day = copies.groupBy("day").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(is_global, F.col("copies")).otherwise(0)).alias("global_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[(total(c, True) - total(c, False)).alias(f"{c}_gap")
          for c in ("cases", "new_cases", "population")])
    return per_day.select(
        "day", *[F.col(c).cast("bigint").alias(c) for c in
                 ("rows", "global_rows", "repeated_rows", "cases_gap", "new_cases_gap", "population_gap")])
