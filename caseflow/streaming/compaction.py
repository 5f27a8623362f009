"""Merging the count log's many partial records into one per minute and key.

The job runs now and then, takes the records that are new since its last run, and
rewrites only the days they fall on. Its stream checkpoint remembers what was taken,
so a run that was stopped adds nothing twice. Counts sum per UTC minute and
lower-cased key, so each day's totals, and every report built on them, stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, minute_start, utc_date
from caseflow.functions.numbers import strict_integer
from caseflow.sources.count_log import COMPACTED_SCHEMA, CompactedLog
from caseflow.sources.day_totals import add_to_days, ensure_day_totals


def minute_totals(count_records: DataFrame) -> DataFrame:
    """Records summed per UTC minute and lower-cased key, with the minute's day."""
    return (count_records
            .select(minute_start("ts").alias("timestamp"), F.lower("msg_key").alias("key"),
                    strict_integer("msg_value", "msg_value").alias("n"))
            .groupBy("timestamp", "key").agg(F.sum("n").alias("value"))
            .withColumn("day", day_label(utc_date("timestamp"))))


def start_compaction(count_records: DataFrame, log: CompactedLog, checkpoint: str):
    """Start merging everything new in the stream ``count_records`` into ``log``; returns the query."""
    ensure_day_totals(count_records.sparkSession, log.path, COMPACTED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_to_days(minute_totals(batch).checkpoint(), log.path, COMPACTED_SCHEMA, ["timestamp", "key", "day"],
                    "value", version=batch_id)

    return (count_records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())
