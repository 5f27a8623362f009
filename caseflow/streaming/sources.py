"""Streaming inputs: topic records landed as Parquet files.

The same column layout as a broker source (partition, offset, record time,
key, value) is read from a folder of Parquet files with Structured
Streaming's file source; ``pattern`` picks the files of one topic when
several tables share a folder. With a broker, swap in
``readStream.format("kafka")`` and project the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

COUNT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])


def table_stream_location(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file pattern to stream a table ``<data_dir>/<table>.parquet`` from.

    A table written by Spark is a folder of part files and is streamed as it
    is; a table that is one Parquet file is streamed from its parent folder
    with a pattern picking that file, since a file stream reads folders.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    return (data_dir, f"{table}.parquet") if single else (path, None)


def landed_stream(spark: SparkSession, folder: str, pattern: str | None, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files in ``folder`` (those matching ``pattern``, if given)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def post_message_stream(spark: SparkSession, folder: str, pattern: str | None = "post_messages*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Post-topic records as a stream."""
    return landed_stream(spark, folder, pattern, POST_MESSAGE_SCHEMA, max_files_per_trigger)


def count_message_stream(spark: SparkSession, folder: str, pattern: str | None = "count_messages*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Count-topic records as a stream."""
    return landed_stream(spark, folder, pattern, COUNT_MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                        value_column: str = "payload",
                        starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the landed-file columns.

    Yields ``msg_partition, msg_offset, ts, msg_key`` and the value as text
    under ``value_column`` (``payload`` for posts, ``msg_value`` for
    counts), so every job runs unchanged on a broker. Needs the
    spark-sql-kafka connector on the classpath.
    """
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
    return records.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias(value_column))
