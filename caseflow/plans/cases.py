"""Batch queries over the case snapshots and the country lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, label_of, parse_run_date
from caseflow.functions.numbers import lenient_integer
from caseflow.operators import cases as ops
from caseflow.sources.tables import case_snapshots, country_lookup

# Queries of this module that take (spark, data folder) and nothing else.
QUERY_NAMES = (
    "lenient_confirmed", "snapshot_day_pairs", "country_case_delta", "country_case_series",
    "region_case_deltas", "country_level_lookup", "country_lookup_join",
    "snapshot_quality_audit", "lookup_coverage_audit",
    "case_series_repair",
)

# The report day the registered example queries use; any MM-dd-yyyy text works.
DEFAULT_REPORT_DAY = "02-15-2021"


def _day_files(report_day: str) -> tuple[str, str]:
    day = parse_run_date(report_day)
    return ops.file_name(label_of(day)), ops.file_name(label_of(day - dt.timedelta(days=1)))


def lenient_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with its cumulative count read leniently."""
    return ops.lenient_confirmed(case_snapshots(spark, data_dir))


def snapshot_day_pairs(spark: SparkSession, data_dir: str,
                       report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Each region's row of the report day paired with its row of the day before."""
    current, previous = _day_files(report_day)
    snapshots = case_snapshots(spark, data_dir)
    return ops.day_pairs(ops.rows_of_file(snapshots, current), ops.rows_of_file(snapshots, previous))


def _two_files(spark: SparkSession, data_dir: str, report_day: str) -> DataFrame:
    current, previous = _day_files(report_day)
    return case_snapshots(spark, data_dir).where(F.col("source_file").isin(current, previous))


def country_case_delta(spark: SparkSession, data_dir: str,
                       report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Per country: cases on the report day and new cases since the day before."""
    day = parse_run_date(report_day)
    totals = ops.country_deltas(_two_files(spark, data_dir, report_day))
    return totals.where(F.col("day_date") == F.lit(day)).select("country", "cases", "new_cases")


def country_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report day and country: cases and new cases over the whole snapshot series."""
    return (ops.country_deltas(case_snapshots(spark, data_dir))
            .select(day_label("day_date").alias("day"), "country", "cases", "new_cases"))


def region_case_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of every region over every pair of consecutive files."""
    return (ops.region_deltas(case_snapshots(spark, data_dir))
            .select("day", "Combined_Key", "country", "confirmed", "previous", "new_cases"))


def country_level_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows of whole countries, duplicates kept."""
    return ops.country_level(country_lookup(spark, data_dir))


def country_lookup_join(spark: SparkSession, data_dir: str,
                        report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Country totals of the report day with codes and population attached."""
    totals = country_case_delta(spark, data_dir, report_day)
    joined = ops.attach_lookup(totals, ops.country_level(country_lookup(spark, data_dir)))
    return joined.select("code", "code3", "country", "cases", "new_cases", "population")


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file, the defects that change or lose report rows.

    Row-level counts come from one aggregation per file; region
    comparisons use the previous calendar day's file, found by date.
    """
    snaps = case_snapshots(spark, data_dir)
    cols = snaps.columns
    exact = (snaps.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
             .groupBy("source_file").agg(
                 F.sum("copies").alias("rows"),
                 F.sum(F.col("copies") - 1).alias("repeated_rows"),
                 F.sum(F.when(F.col("Combined_Key").isNull(), F.col("copies")).otherwise(0)).alias("null_keys"),
                 F.sum(F.when(lenient_integer("Confirmed").isNull(), F.col("copies")).otherwise(0))
                 .alias("bad_confirmed")))
    keys = (snaps.where(F.col("Combined_Key").isNotNull())
            .groupBy("source_file", "Combined_Key").agg(F.count(F.lit(1)).alias("n")))
    repeated = keys.groupBy("source_file").agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"))
    dated_keys = keys.select("source_file", ops.file_date().alias("file_date"), "Combined_Key")
    here = dated_keys.select("source_file", "file_date", "Combined_Key")
    there = dated_keys.select(F.date_add("file_date", 1).alias("file_date"), "Combined_Key",
                              F.lit(True).alias("seen_before"))
    files = snaps.select("source_file").distinct().withColumn("file_date", ops.file_date())
    has_previous = (files.select(F.date_add("file_date", 1).alias("file_date"))
                    .distinct().withColumn("previous_exists", F.lit(True)))
    # Keys present in both files, or only in one, per later file.
    both = here.join(there, ["file_date", "Combined_Key"], "full_outer")
    region_changes = (both.join(files.select(F.col("source_file").alias("owner"), "file_date"),
                                "file_date", "inner")
                      .groupBy("owner").agg(
                          F.count(F.when(F.col("source_file").isNull(), 1)).alias("missing_regions"),
                          F.count(F.when(F.col("seen_before").isNull(), 1)).alias("new_regions")))
    negatives = (ops.region_deltas(snaps).where(F.col("new_cases") < 0)
                 .groupBy("day_date").agg(F.count(F.lit(1)).alias("negative_deltas")))
    result = (files.join(exact, "source_file", "left")
              .join(repeated, "source_file", "left")
              .join(has_previous, "file_date", "left")
              .join(region_changes.withColumnRenamed("owner", "source_file"), "source_file", "left")
              .join(negatives.withColumnRenamed("day_date", "file_date"), "file_date", "left"))
    previous = F.col("previous_exists").isNotNull()
    return result.select(
        "source_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.col("bad_confirmed").cast("bigint").alias("bad_confirmed"),
        F.when(previous, F.coalesce("missing_regions", F.lit(0))).cast("bigint").alias("missing_regions"),
        F.when(previous, F.coalesce("new_regions", F.lit(0))).cast("bigint").alias("new_regions"),
        F.when(previous, F.coalesce("negative_deltas", F.lit(0))).cast("bigint").alias("negative_deltas"),
    )


def lookup_coverage_audit(spark: SparkSession, data_dir: str,
                          report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Countries of the report day's snapshot that never reach the report, and why."""
    current, previous = _day_files(report_day)
    snaps = case_snapshots(spark, data_dir)
    cur = ops.rows_of_file(snaps, current)
    prev_keys = (ops.rows_of_file(snaps, previous).where(F.col("Combined_Key").isNotNull())
                 .select("Combined_Key").distinct().withColumn("has_previous", F.lit(1)))
    countries = (cur.join(prev_keys, "Combined_Key", "left")
                 .groupBy(F.col("Country_Region").alias("country"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("has_previous").alias("paired")))
    lookup = (ops.country_level(country_lookup(spark, data_dir))
              .groupBy(F.col("Country_Region").alias("country"))
              .agg(F.count(F.when(F.col("iso2").isNotNull(), 1)).alias("coded")))
    status = (F.when(F.col("paired").isNull(), F.lit("no_pairs"))
              .when(F.col("coded").isNull(), F.lit("no_lookup"))
              .when(F.col("coded") == 0, F.lit("no_code")))
    return (countries.join(lookup, "country", "left")
            .select("country", status.alias("status"), F.col("rows").cast("bigint").alias("rows"))
            .where(F.col("status").isNotNull()))


def case_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region's daily cases with missing days filled and downward corrections spread back."""
    return ops.repaired_series(case_snapshots(spark, data_dir)).select(
        "region", day_label("day_date").alias("day"), "cases", "new_cases")
