"""Totals kept by day, where a rewritten day shows up all at once.

Each rewrite of a day is a folder of its own, ``day=.../version=...``, which one
rename puts in place. Readers take the newest version of each day, so they see a
day as it was before or after a rewrite, never both and never neither. Versions
carry the number of the stream batch that wrote them: a replayed batch starts
from the versions before its own and writes its own again, so nothing is added
twice. Older versions stay until whoever owns the storage removes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources import warehouse


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("version", T.LongType())])


def ensure_day_totals(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` when there is none; ``schema`` holds a text column ``day``."""
    warehouse.ensure_table(spark, path, _stored(schema), ["day", "version"])


def newest_versions(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[str] | None = None,
                    before: int | None = None) -> dict[str, int]:
    """The newest version of each day (of ``days``, older than ``before``): one small row per day."""
    found = spark.read.schema(_stored(schema)).parquet(path).select("day", "version")
    if days is not None:
        found = found.where(F.col("day").isin(list(days)))
    if before is not None:
        found = found.where(F.col("version") < before)
    return {row.day: row.version for row in found.groupBy("day").agg(F.max("version").alias("version")).collect()}


def read_day_totals(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[str] | None = None,
                    before: int | None = None) -> DataFrame:
    """The totals of every day, or of ``days`` only; no other day's files are opened."""
    versions = newest_versions(spark, path, schema, days, before)
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/day={day}/version={version}" for day, version in sorted(versions.items())]
    return spark.read.schema(_stored(schema)).option("basePath", path).parquet(*folders).select(*schema.names)


def add_to_days(added: DataFrame, path: str, schema: T.StructType, keys: Sequence[str], total: str,
                version: int) -> None:
    """Add the ``total`` of each key in ``added`` to what its day holds, as a new version of that day.

    Days without new rows are neither read nor written. ``added`` is read twice, so
    pass stored rows. Each day leaves as few files as its size allows.
    """
    spark = added.sparkSession
    days = [row.day for row in added.select("day").distinct().collect()]
    stored = read_day_totals(spark, path, schema, days, before=version)
    totals = stored.unionByName(added.select(*schema.names)).groupBy(*keys).agg(F.sum(total).alias(total))
    (totals.select(*schema.names, F.lit(version).cast("bigint").alias("version"))
     .hint("rebalance", F.col("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "version").parquet(path))
