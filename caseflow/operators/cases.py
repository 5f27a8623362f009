"""Operators on the daily case snapshots and the country lookup.

A snapshot file is identified by ``source_file`` (``MM-dd-yyyy.csv``); the
report day D pairs each region's row in D's file with its row in the file of
D minus one day, by exact ``Combined_Key``. Regions present on one side only
drop out, and repeated keys multiply, as an inner join does.

Per-country totals never materialise those pairs: the rows are first
reduced to one row per (day, key, country) holding row counts and sums, and
the pair sums follow from them arithmetically. A hot key therefore costs one
row per side instead of ``m * k`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, parse_day_label
from caseflow.functions.numbers import lenient_integer


def file_date(source_file: str = "source_file"):
    """DATE named by a ``MM-dd-yyyy.csv`` file name; NULL for other names."""
    return parse_day_label(F.regexp_extract(F.col(source_file), r"^(.*)\.csv$", 1))


def file_name(label: str) -> str:
    return f"{label}.csv"


def lenient_confirmed(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row's cumulative count read leniently as a whole number."""
    return snapshots.select("source_file", "Combined_Key", "Confirmed",
                            lenient_integer("Confirmed").alias("confirmed_value"))


def rows_of_file(snapshots: DataFrame, source_file: str) -> DataFrame:
    return snapshots.where(F.col("source_file") == F.lit(source_file))


def day_pairs(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each current row paired with each previous row of identical Combined_Key."""
    cur = current.select("Combined_Key", F.col("Country_Region").alias("country"),
                         F.col("Confirmed").alias("confirmed_cur"))
    prev = previous.select("Combined_Key", F.col("Confirmed").alias("confirmed_prev"))
    return cur.join(prev, "Combined_Key", "inner").select(
        "Combined_Key", "country", "confirmed_cur", "confirmed_prev")


def _dated(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(file_date().alias("file_date"), "Combined_Key", "Country_Region",
                            lenient_integer("Confirmed").alias("n"))


def region_deltas(snapshots: DataFrame) -> DataFrame:
    """Every pair of a region's rows in consecutive files, with the change.

    ``day_date`` is the later file's day. A region missing from either file
    has no row for that day; the change is never bridged across a gap.
    """
    dated = _dated(snapshots).where(F.col("file_date").isNotNull())
    cur = dated.select(F.col("file_date").alias("day_date"), "Combined_Key",
                       F.col("Country_Region").alias("country"), F.col("n").alias("confirmed"))
    prev = dated.select(F.date_add("file_date", 1).alias("day_date"), "Combined_Key",
                        F.col("n").alias("previous"))
    return (cur.join(prev, ["day_date", "Combined_Key"], "inner")
            .select("day_date", day_label("day_date").alias("day"), "Combined_Key", "country",
                    "confirmed", "previous",
                    (F.col("confirmed") - F.col("previous")).alias("new_cases")))


def country_deltas(snapshots: DataFrame) -> DataFrame:
    """Per report day and exact country text: summed cases and new cases over paired regions.

    ``cases`` sums the report-day values of all pairs; ``new_cases`` sums
    (day value - previous value) over pairs where both are known. Each is
    NULL when no pair adds to it. Output: ``day_date``, ``country``,
    ``cases``, ``new_cases``.
    """
    dated = _dated(snapshots).where(F.col("file_date").isNotNull() & F.col("Combined_Key").isNotNull())
    regions = (dated.groupBy("file_date", "Combined_Key", "Country_Region")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("n").alias("known"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("total")))
    # Each region row plays two roles: "current" on its own day and
    # "previous" on the day after. A window over (day, region key) - a group
    # of a few rows - then sets the previous side's totals beside every
    # current row, so the snapshots are scanned once and never self-joined.
    roles = regions.select("Combined_Key", F.col("Country_Region").alias("country"), F.explode(F.array(
        F.struct(F.col("file_date").alias("day_date"), F.lit(True).alias("current"),
                 "rows", "known", "total"),
        F.struct(F.date_add("file_date", 1).alias("day_date"), F.lit(False).alias("current"),
                 "rows", "known", "total"))).alias("r")).select("Combined_Key", "country", "r.*")
    region = Window.partitionBy("day_date", "Combined_Key")
    previous = ~F.col("current")
    pairs = (roles.select(
        "day_date", "country", "current",
        F.col("known").alias("m_known"), F.col("total").alias("m_sum"),
        F.sum(F.when(previous, F.col("rows"))).over(region).alias("k"),
        F.sum(F.when(previous, F.col("known"))).over(region).alias("k_known"),
        F.sum(F.when(previous, F.col("total"))).over(region).alias("k_sum"))
        .where(F.col("current") & F.col("k").isNotNull()))
    return (pairs.groupBy("day_date", "country").agg(
        F.sum(F.col("k") * F.col("m_known")).alias("cases_pairs"),
        F.sum(F.col("k") * F.col("m_sum")).alias("cases_sum"),
        F.sum(F.col("m_known") * F.col("k_known")).alias("delta_pairs"),
        F.sum(F.col("k_known") * F.col("m_sum") - F.col("m_known") * F.col("k_sum")).alias("delta_sum"))
        .select("day_date", "country",
                F.when(F.col("cases_pairs") > 0, F.col("cases_sum")).cast("bigint").alias("cases"),
                F.when(F.col("delta_pairs") > 0, F.col("delta_sum")).cast("bigint").alias("new_cases")))


def country_level(lookup: DataFrame) -> DataFrame:
    """Lookup rows of whole countries (no province); duplicates are kept."""
    return lookup.where(F.col("Province_State").isNull())


def attach_lookup(totals: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Codes and population for each country's totals, by exact country name.

    Countries without a lookup row vanish; a country with two rows gets two.
    The lookup is a fixed-size reference table, so Spark broadcasts it
    whenever its measured size is under the broadcast threshold.
    """
    lookup = country_rows.select(
        F.col("Country_Region").alias("country"),
        F.col("iso2").alias("code"), "code3",
        lenient_integer("Population").alias("population"))
    return totals.join(lookup, "country", "inner")


def repaired_series(snapshots: DataFrame) -> DataFrame:
    """Each region's cumulative cases for every day, without gaps and never falling.

    Keys that differ only in the spaces around commas are one region. A day's reading is
    the largest in its file, and a day without one carries the latest before it, up to
    the table's last file. A later, smaller reading corrects the days before it downward:
    ``cases`` is the smallest of a day and all later ones, so that ``new_cases`` (NULL on
    the first day) are never negative and add up. Output: ``region``, ``day_date``,
    ``cases``, ``new_cases``.

    Only one row per region and reading is sorted; the days between are added after.
    """
    region = F.regexp_replace("Combined_Key", " *, *", ", ")
    dated = snapshots.select(file_date().alias("day_date"), region.alias("region"), lenient_integer("Confirmed").alias("n"))
    last_file = dated.agg(F.max("day_date").alias("last_file"))
    readings = (dated.where("region IS NOT NULL AND n IS NOT NULL AND day_date IS NOT NULL")
                .groupBy("region", "day_date").agg(F.max("n").alias("n")))
    by_day = Window.partitionBy("region").orderBy("day_date")
    lowest = readings.select(
        "region", "day_date", F.lead("day_date").over(by_day).alias("next_date"),
        F.min("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("cases"))
    steps = lowest.withColumn("previous", F.lag("cases").over(by_day))
    until = F.coalesce(F.date_sub("next_date", 1), last_file.scalar())
    days = steps.select("region", "cases", "previous", F.posexplode(F.sequence("day_date", until)).alias("pos", "day_date"))
    return days.select(
        "region", "day_date", "cases",
        F.when(F.col("pos") > 0, F.lit(0)).otherwise(F.col("cases") - F.col("previous")).cast("bigint").alias("new_cases"))
