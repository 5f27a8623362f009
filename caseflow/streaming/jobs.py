"""Runnable streaming jobs.

Each job reads landed topic records from a folder as a stream, keeps its
offsets and state in a checkpoint folder, and writes to tables. Stopping a
job and starting it again with the same checkpoint resumes where it left
off; a batch that ran only partly is replayed and overwrites its own output.
The ``run_*`` helpers run a job over everything available (an
``availableNow`` trigger), stop, and return its result table.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from caseflow.plans.report import store_reports
from caseflow.session import work_folder
from caseflow.sources import tables, warehouse
from caseflow.sources.count_log import CompactedLog, Topic, read_compacted_log, read_count_log
from caseflow.streaming import compaction, fan_out
from caseflow.streaming import counts as count_stream
from caseflow.streaming import posts as post_stream
from caseflow.streaming import surges
from caseflow.streaming.sources import (
    count_message_stream,
    post_message_stream,
    table_stream_location,
)


# Jobs of this module that take (spark, data folder) and return their result table.
QUERY_NAMES = ("daily_word_counts", "word_count_updates", "minute_post_counts", "live_daily_post_totals",
               "post_surge_watch", "post_fan_out_job", "count_log_compaction_job")


def _await(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def run_post_stream_job(spark: SparkSession, source_folder: str, word_table: str,
                        count_log: str, quarantine: str, checkpoint: str,
                        pattern: str | None = "post_messages*.parquet",
                        lateness: str = post_stream.DEFAULT_LATENESS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole post stream job over everything available, then stop.

    Two streaming queries read the same topic, each with its own
    checkpoint: one keeps per-day word totals in ``word_table``, the other
    publishes per-minute counts to ``count_log`` and sets invalid payloads
    aside in ``quarantine``. Returns the word table.
    """
    warehouse.ensure_table(spark, word_table, warehouse.WORD_SCHEMA)
    words = post_stream.start_word_counts(
        post_message_stream(spark, source_folder, pattern, max_files_per_trigger),
        word_table, f"{checkpoint}/words", lateness)
    minutes = post_stream.start_minute_counts(
        post_message_stream(spark, source_folder, pattern, max_files_per_trigger),
        count_log, f"{checkpoint}/minutes", quarantine)
    _await(words, minutes)
    return warehouse.read_table(spark, word_table, warehouse.WORD_SCHEMA)


def run_word_counts(spark: SparkSession, source_folder: str, word_table: str, checkpoint: str,
                    pattern: str | None = "post_messages*.parquet",
                    lateness: str = post_stream.DEFAULT_LATENESS,
                    updates_log: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming word count over everything available; returns the word table."""
    warehouse.ensure_table(spark, word_table, warehouse.WORD_SCHEMA)
    query = post_stream.start_word_counts(
        post_message_stream(spark, source_folder, pattern, max_files_per_trigger),
        word_table, checkpoint, lateness, updates_log)
    _await(query)
    return warehouse.read_table(spark, word_table, warehouse.WORD_SCHEMA)


def run_minute_counts(spark: SparkSession, source_folder: str, count_log: str, checkpoint: str,
                      pattern: str | None = "post_messages*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish per-minute counts for everything available; returns the summed count log."""
    query = post_stream.start_minute_counts(
        post_message_stream(spark, source_folder, pattern, max_files_per_trigger),
        count_log, checkpoint)
    _await(query)
    return post_stream.summed_count_log(read_count_log(spark, count_log))


def run_posts_to_report(spark: SparkSession, messages: DataFrame, count_log: str | Topic, checkpoint: str,
                        snapshot_dir: str, lookup_file: str, report_table: str,
                        first: dt.date, last: dt.date) -> DataFrame:
    """From posts to stored reports: count the post stream, then report every day from ``first`` to ``last``.

    ``messages`` is the post stream (landed files or a broker topic). Its per-minute
    counts go to ``count_log``, which the reports then read; ``report_table`` names a
    table of the catalog. A job that was stopped is simply run again: the stream resumes
    from its checkpoint, and each report replaces its own day. Returns the whole table.
    """
    _await(post_stream.start_minute_counts(messages, count_log, checkpoint))
    store_reports(spark, count_log, snapshot_dir, lookup_file, report_table, first, last)
    return spark.table(report_table).select(*warehouse.REPORT_SCHEMA.names)


def run_daily_totals(spark: SparkSession, source_folder: str, table: str, checkpoint: str,
                     pattern: str | None = "count_messages*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily totals from the count topic for everything available; returns the table."""
    warehouse.ensure_table(spark, table, count_stream.TOTALS_SCHEMA)
    query = count_stream.start_daily_totals(
        count_message_stream(spark, source_folder, pattern, max_files_per_trigger), table, checkpoint)
    _await(query)
    return warehouse.read_table(spark, table, count_stream.TOTALS_SCHEMA)


def daily_word_counts(spark: SparkSession, data_dir: str,
                      lateness: str = post_stream.DEFAULT_LATENESS) -> DataFrame:
    """Streaming word frequencies per UTC day over the post topic, into a fresh word table."""
    work = work_folder(spark, "daily-word-counts")
    folder, pattern = table_stream_location(spark, data_dir, tables.POST_MESSAGES)
    return run_word_counts(spark, folder, f"{work}/wordcount", f"{work}/checkpoint",
                           pattern=pattern, lateness=lateness)


def word_count_updates(spark: SparkSession, data_dir: str,
                       lateness: str = post_stream.DEFAULT_LATENESS) -> DataFrame:
    """The changed running word totals each batch of the streaming word count emitted."""
    work = work_folder(spark, "word-count-updates")
    folder, pattern = table_stream_location(spark, data_dir, tables.POST_MESSAGES)
    run_word_counts(spark, folder, f"{work}/wordcount", f"{work}/checkpoint",
                    pattern=pattern, lateness=lateness, updates_log=f"{work}/updates")
    return spark.read.schema("count bigint, word string, day string, batch_id bigint").parquet(
        f"{work}/updates").select("batch_id", "day", "word", "count")


def minute_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-minute post counts published to a fresh count log, summed per minute and key."""
    work = work_folder(spark, "minute-post-counts")
    folder, pattern = table_stream_location(spark, data_dir, tables.POST_MESSAGES)
    return run_minute_counts(spark, folder, f"{work}/count_log", f"{work}/checkpoint", pattern=pattern)


def live_daily_post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily post totals per country code from the count topic."""
    work = work_folder(spark, "live-daily-post-totals")
    folder, pattern = table_stream_location(spark, data_dir, tables.COUNT_MESSAGES)
    totals = run_daily_totals(spark, folder, f"{work}/totals", f"{work}/checkpoint", pattern=pattern)
    return totals.select("day", "code", F.col("tweets").cast("bigint").alias("tweets"))


def post_surge_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a country's posts jump above those of the day before, kept current from the post stream."""
    work = work_folder(spark, "post-surge-watch")
    folder, pattern = table_stream_location(spark, data_dir, tables.POST_MESSAGES)
    _await(surges.start_surge_watch(post_message_stream(spark, folder, pattern), f"{work}/hours", f"{work}/surges",
                                    f"{work}/checkpoint"))
    return surges.read_surges(spark, f"{work}/surges")


def post_fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals, minute counts and invalid payloads from one reading of the post stream; returns its ledger."""
    work = work_folder(spark, "post-fan-out")
    folder, pattern = table_stream_location(spark, data_dir, tables.POST_MESSAGES)
    _await(fan_out.start_fan_out(post_message_stream(spark, folder, pattern), work, f"{work}/checkpoint"))
    return fan_out.read_ledger(spark, work)


def run_compaction(spark: SparkSession, count_records: DataFrame, log: CompactedLog, checkpoint: str) -> DataFrame:
    """Merge all count records that are new since the last run into the compacted log; returns the log."""
    _await(compaction.start_compaction(count_records, log, checkpoint))
    return read_compacted_log(spark, log)


def count_log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count topic with its partial records merged into one per minute and key."""
    work = work_folder(spark, "count-log-compaction")
    folder, pattern = table_stream_location(spark, data_dir, tables.COUNT_MESSAGES)
    return run_compaction(spark, count_message_stream(spark, folder, pattern), CompactedLog(f"{work}/log"),
                          f"{work}/checkpoint")


class _ProgressLog(StreamingQueryListener):
    """Every progress report of the streaming queries run while it listens.

    A query itself keeps only its latest reports.
    """

    def __init__(self) -> None:
        self.reports: dict[str, list] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.reports.setdefault(str(event.progress.runId), []).append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


EVICTION_SCHEMA = (
    "batch_id bigint, watermark string, input_rows bigint, late_rows_dropped bigint, "
    "state_rows bigint, state_rows_removed bigint"
)


def word_state_eviction(spark: SparkSession, source_folder: str, word_table: str, checkpoint: str,
                        pattern: str | None = "post_messages*.parquet", lateness: str = "2 hours",
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Run the streaming word count file by file and report, per batch, what the watermark did.

    For each micro-batch: its watermark, the input rows, the rows dropped as
    late because their day was closed by the previous batch's watermark, the
    word totals held in state, and the totals forgotten because this batch's
    watermark closed their day (a row of such a day still counts, and its
    total is written, before the day is forgotten). These come from the
    query's progress reports, one small row per batch, all of them kept.
    """
    warehouse.ensure_table(spark, word_table, warehouse.WORD_SCHEMA)
    log = _ProgressLog()
    spark.streams.addListener(log)
    try:
        query = post_stream.start_word_counts(
            post_message_stream(spark, source_folder, pattern, max_files_per_trigger),
            word_table, checkpoint, lateness)
        _await(query)
        # Reports arrive in order and before the notice that the query has ended.
        if not log.ended[str(query.runId)].wait(timeout=300):
            raise RuntimeError("the end of the streaming query was never reported")
    finally:
        spark.streams.removeListener(log)
    rows = []
    for progress in log.reports.get(str(query.runId), []):
        operators = progress.stateOperators
        rows.append((
            progress.batchId,
            progress.eventTime.get("watermark"),
            progress.numInputRows,
            sum(op.numRowsDroppedByWatermark for op in operators),
            sum(op.numRowsTotal for op in operators if op.operatorName != "dedupe"),
            sum(op.numRowsRemoved for op in operators if op.operatorName != "dedupe"),
        ))
    return spark.createDataFrame(rows, EVICTION_SCHEMA)
