"""Readers for the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers
select only the columns the jobs use, so Parquet scans stay narrow; filters
applied later reach the scan through Catalyst.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_MESSAGES = "post_messages"
COUNT_MESSAGES = "count_messages"
CASE_SNAPSHOTS = "case_snapshots"
COUNTRY_LOOKUP = "country_lookup"
WORD_HISTORY = "word_history"
REPORT_HISTORY = "report_history"

POST_MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "ts", "msg_key", "payload"]
COUNT_MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "ts", "msg_key", "msg_value"]
SNAPSHOT_COLUMNS = [
    "source_file", "FIPS", "Admin2", "Province_State", "Country_Region", "Last_Update", "Lat",
    "Long_", "Confirmed", "Deaths", "Recovered", "Active", "Combined_Key", "Incident_Rate",
    "Case_Fatality_Ratio",
]
LOOKUP_COLUMNS = [
    "UID", "iso2", "iso3", "code3", "FIPS", "Admin2", "Province_State", "Country_Region", "Lat",
    "Long_", "Combined_Key", "Population",
]
WORD_COLUMNS = ["count", "word", "day"]
REPORT_COLUMNS = [
    "code", "code3", "country", "cases", "new_cases", "population", "tweets",
    "new_cases_per_tweet", "day",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the post topic: partition, offset, record time, key, JSON payload."""
    return read_table(spark, data_dir, POST_MESSAGES).select(*POST_MESSAGE_COLUMNS)


def count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the count topic: partial per-minute post counts as key and value text."""
    return read_table(spark, data_dir, COUNT_MESSAGES).select(*COUNT_MESSAGE_COLUMNS)


def case_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily case files, one row per region per file, all text, with the file name."""
    return read_table(spark, data_dir, CASE_SNAPSHOTS).select(*SNAPSHOT_COLUMNS)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and province reference rows, all text."""
    return read_table(spark, data_dir, COUNTRY_LOOKUP).select(*LOOKUP_COLUMNS)


def word_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily word table, count widened to BIGINT."""
    df = read_table(spark, data_dir, WORD_HISTORY)
    return df.select(df["count"].cast("bigint").alias("count"), "word", "day")


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily report table."""
    return read_table(spark, data_dir, REPORT_HISTORY).select(*REPORT_COLUMNS)


def headed_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A headed CSV file as text columns ``names``, bound by header name; NULL where the file has none.

    A quote inside a quoted value is written twice. An empty value is NULL, a quoted
    empty one is empty text, and spaces stay.
    """
    # Spark takes quoted empty text for NULL too, unless NULL has a text of its own.
    df = spark.read.options(header=True, inferSchema=False, escape='"', nullValue="\0").csv(path)
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") if n in present else F.lit(None).cast("string").alias(n) for n in names])


def snapshot_csv(spark: SparkSession, path: str, source_file: str) -> DataFrame:
    """One headed daily case CSV, every column as text, plus its file name.

    Read each day's file on its own: their columns may come in another order, and one
    read over many files binds them all to the first file's header.
    """
    return headed_csv(spark, path, SNAPSHOT_COLUMNS[1:]).select(F.lit(source_file).alias("source_file"), "*")


def snapshot_files(spark: SparkSession, folder: str, names: list[str], missing_ok: bool = False) -> DataFrame:
    """The named daily case CSVs of a folder as one table; files may be absent if ``missing_ok``."""
    files = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in SNAPSHOT_COLUMNS))]
    for name in names:
        try:
            files.append(snapshot_csv(spark, f"{folder.rstrip('/')}/{name}", name))
        except AnalysisException as error:
            if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, files)


def lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed country lookup CSV, every column as text."""
    return headed_csv(spark, path, LOOKUP_COLUMNS)
