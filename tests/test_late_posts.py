"""Posts that arrive days late, copies of counted posts, and long eviction reports."""

from __future__ import annotations

import datetime as dt
import json

from caseflow.functions.numbers import is_strict_integer, lenient_integer
from caseflow.plans.posts import post_quarantine
from caseflow.streaming import jobs
from caseflow.streaming.sources import POST_MESSAGE_SCHEMA

START = dt.datetime(2021, 2, 1, 9, tzinfo=dt.timezone.utc)


def _record(offset, days, payload=None):
    return offset, 0, START + dt.timedelta(days=days), None, payload or json.dumps({"text": "word"})


def _land(spark, folder, rows):
    spark.createDataFrame(rows, POST_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_post_four_days_late_counts_and_a_late_copy_does_not(spark, scratch):
    source = f"{scratch}/in"
    for rows in ([_record(0, 0)], [_record(1, 3)], [_record(2, 5)], [_record(3, 1)], [_record(0, 0), _record(0, 0)]):
        _land(spark, source, rows)
    found = jobs.run_minute_counts(spark, source, f"{scratch}/log", f"{scratch}/cp", pattern="*.parquet",
                                   max_files_per_trigger=1).collect()
    assert sorted((r.timestamp.day, r.key, r.value) for r in found) == [
        (1, "global", 1), (2, "global", 1), (4, "global", 1), (6, "global", 1)]


def test_eviction_report_holds_every_batch(spark, scratch):
    setting = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        for i in range(6):
            _land(spark, f"{scratch}/in", [_record(i, i)])
        report = jobs.word_state_eviction(spark, f"{scratch}/in", f"{scratch}/words", f"{scratch}/cp",
                                          pattern="*.parquet")
        assert {r.batch_id for r in report.collect()} >= set(range(6))
    finally:
        spark.conf.set(setting, before)


def test_numbers_end_at_a_line_break(spark):
    row = spark.createDataFrame([("12\n",)], "n string").select(is_strict_integer("n"), lenient_integer("n")).first()
    assert tuple(row) == (False, None)


def test_quarantine_is_repeatable_and_takes_only_invalid_places(spark, scratch):
    _land(spark, f"{scratch}/post_messages.parquet", [
        _record(0, 0, '{"text": "a", "place": {"odd\\nname": 1}}'), _record(1, 0, '{"text": "a", "place": "bare"}'),
        _record(2, 0, "no json")])
    for _ in range(2):
        found = post_quarantine(spark, scratch, table=f"{scratch}/quarantine").collect()
        assert sorted((r.msg_offset, r.reason) for r in found) == [(1, "schema"), (2, "malformed")]
