"""Day-partitioned warehouse tables stored as Parquet folders.

The word table and the report table are partitioned by their ``day`` label.
Writers replace whole day partitions (dynamic partition overwrite) or append
to them, always matching columns by name. A dynamic overwrite writes every
task's output to a staging folder and swaps the touched day folders in only
when the whole job has succeeded, so a merge may read the days it replaces:
all reads finish before any stored file is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.session import work_folder

WORD_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("day", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("code3", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("cases", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("tweets", T.LongType()),
    T.StructField("new_cases_per_tweet", T.DecimalType(36, 2)),
    T.StructField("day", T.StringType()),
])


def _conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A day-partitioned table; the ``day`` folder names are read back as text."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_table(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Write ``rows`` as a new table at ``path``, partitioned by day."""
    _conform(rows, schema).write.mode("errorifexists").partitionBy("day").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str] = ("day",)) -> None:
    """Create an empty table at ``path``, partitioned by ``by``, when there is none."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*by).parquet(path)


def append_rows(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to the table; stored rows, repeats included, stay."""
    _conform(rows, schema).write.mode("append").partitionBy("day").parquet(path)


def replace_days(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace every day partition that ``rows`` holds; other days stay as they were."""
    (_conform(rows, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def ensure_named_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create the catalog table ``name``, partitioned by day, when there is none."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        at = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (day){at}")


def replace_days_by_name(rows: DataFrame, name: str, schema: T.StructType) -> None:
    """Like :func:`replace_days`, for a table of the catalog."""
    (_conform(rows, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(name))


def stage(spark: SparkSession, rows: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Write rows to a fresh folder under the checkpoint root and read them back.

    Cuts the lineage between the rows and the tables they were computed from.
    """
    folder = work_folder(spark, name)
    _conform(rows, schema).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def upsert_days(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
                keys: Sequence[str]) -> None:
    """Merge rows into the table, rewriting only the days they touch.

    Within a touched day, a stored row whose ``keys`` match an update is
    replaced by it; other stored rows of that day stay. Running the same
    merge twice gives the same table, so a replayed batch is harmless. The
    touched days (a handful per batch) are listed first, so only their
    partitions of the stored table are read. ``updates`` is read three
    times; pass a checkpointed or cheap frame.
    """
    days = sorted(row.day for row in updates.select("day").distinct().collect())
    if not days:
        return
    stored = read_table(spark, path, schema).where(F.col("day").isin(days))
    kept = stored.join(updates.select(*keys), list(keys), "left_anti")
    replace_days(kept.unionByName(_conform(updates, schema)), path, schema)


def rewrite_days(spark: SparkSession, path: str, schema: T.StructType, days: DataFrame,
                 transform) -> None:
    """Replace the listed days with ``transform`` of their stored rows."""
    listed = sorted(row.day for row in days.select("day").distinct().collect())
    if not listed:
        return
    stored = read_table(spark, path, schema).where(F.col("day").isin(listed))
    replace_days(transform(stored), path, schema)
