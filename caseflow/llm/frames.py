"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import work_folder

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reused(frame: DataFrame) -> DataFrame:
    """Keep a narrow intermediate on executor disks because several steps read it.

    Spark recomputes the parts of a lost executor from their lineage, so every
    frame passed here must be deterministic.
    """
    return frame.persist(StorageLevel.DISK_ONLY)


def saved(frame: DataFrame) -> DataFrame:
    """Compute an intermediate once into a table in the shared checkpoint folder.

    Cuts the plan, which would otherwise grow with every step that builds on it, and
    survives lost executors. Later steps read only the columns they need, and as Spark
    knows the size of the table, it can broadcast a small one.
    """
    folder = work_folder(frame.sparkSession, "saved")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-space characters; NULL counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside the lambda of ``transform`` or ``filter`` may be computed
    again for every element; a lambda's own variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
