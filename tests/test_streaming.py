"""Streaming jobs: day rollover, eviction, late rows, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from caseflow.sources import warehouse
from caseflow.streaming import jobs
from caseflow.streaming import posts as post_stream
from caseflow.streaming.sources import COUNT_MESSAGE_SCHEMA, POST_MESSAGE_SCHEMA

UTC = dt.timezone.utc


def _post(offset, when, text, code=None, partition=0):
    place = {"country_code": code} if code is not None else None
    return (offset, partition, when, None, json.dumps({"text": text, "place": place}))


def _land(spark, folder, rows, schema=POST_MESSAGE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _words(df):
    return {(r.word, r.day): r["count"] for r in df.collect()}


def test_day_rollover_eviction_and_late_rows(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/words", f"{scratch}/cp"
    d8 = dt.datetime(2020, 12, 8, tzinfo=UTC)
    d9 = dt.datetime(2020, 12, 9, tzinfo=UTC)
    batches = [
        [_post(0, d8.replace(hour=10), "a b")],
        [_post(1, d8.replace(hour=11), "a")],
        [_post(2, d9.replace(hour=1), "a")],
        [_post(3, d9.replace(hour=2), "c")],
        [_post(4, d8.replace(hour=12), "late")],
    ]
    for rows in batches:
        _land(spark, source, rows)
    report = jobs.word_state_eviction(spark, source, table, checkpoint, pattern="*.parquet",
                                      lateness="10 minutes", max_files_per_trigger=1)
    got = _words(warehouse.read_table(spark, table, warehouse.WORD_SCHEMA))
    assert got == {("a", "12-08-2020"): 2, ("b", "12-08-2020"): 1, ("a", "12-09-2020"): 1,
                   ("c", "12-09-2020"): 1}
    per_batch = {r.batch_id: r for r in report.collect()}
    assert len(per_batch) == 5
    assert per_batch[4].late_rows_dropped >= 1
    assert sum(r.state_rows_removed for r in per_batch.values()) >= 2


def test_restart_gives_the_same_table(spark, scratch):
    d = dt.datetime(2021, 2, 1, tzinfo=UTC)
    rows = [_post(i, d + dt.timedelta(minutes=7 * i), f"w{i % 3} common", "DK" if i % 2 else None)
            for i in range(40)]
    one_go = f"{scratch}/one"
    _land(spark, f"{one_go}/in", rows)
    expected = _words(jobs.run_word_counts(spark, f"{one_go}/in", f"{one_go}/words", f"{one_go}/cp",
                                           pattern="*.parquet"))
    split = f"{scratch}/split"
    _land(spark, f"{split}/in", rows[:15])
    # A copy of an earlier record arrives again in the second file.
    _land(spark, f"{split}/in", rows[15:30] + [rows[3]])
    jobs.run_word_counts(spark, f"{split}/in", f"{split}/words", f"{split}/cp", pattern="*.parquet",
                         max_files_per_trigger=1)
    _land(spark, f"{split}/in", rows[30:])
    got = _words(jobs.run_word_counts(spark, f"{split}/in", f"{split}/words", f"{split}/cp",
                                      pattern="*.parquet"))
    assert got == expected
    assert expected[("common", "02-01-2021")] == 40


def test_word_table_keeps_untouched_rows(spark, scratch):
    table = f"{scratch}/words"
    stored = spark.createDataFrame(
        [(5, "old", "01-31-2021"), (9, "a", "02-01-2021"), (4, "kept", "02-01-2021")],
        "count bigint, word string, day string")
    warehouse.create_table(stored, table, warehouse.WORD_SCHEMA)
    _land(spark, f"{scratch}/in", [_post(0, dt.datetime(2021, 2, 1, 5, tzinfo=UTC), "a a")])
    got = _words(jobs.run_post_stream_job(spark, f"{scratch}/in", table, f"{scratch}/log",
                                          f"{scratch}/quarantine", f"{scratch}/cp",
                                          pattern="*.parquet"))
    assert got == {("old", "01-31-2021"): 5, ("a", "02-01-2021"): 2, ("kept", "02-01-2021"): 4}


def test_replayed_batch_replaces_its_count_log_slice(spark, scratch):
    source, log, checkpoint = f"{scratch}/in", f"{scratch}/log", f"{scratch}/cp"
    d = dt.datetime(2021, 2, 1, 9, tzinfo=UTC)
    _land(spark, source, [_post(i, d + dt.timedelta(seconds=20 * i), "x", "US" if i % 2 else "us")
                          for i in range(6)])
    first = {(r.timestamp, r.key): r.value for r in
             jobs.run_minute_counts(spark, source, log, checkpoint, pattern="*.parquet").collect()}
    # Forget that batch 0 committed, as after a crash between the sink write and the commit.
    for name in ("0", ".0.crc"):
        os.remove(Path(checkpoint) / "commits" / name)
    again = {(r.timestamp, r.key): r.value for r in
             jobs.run_minute_counts(spark, source, log, checkpoint, pattern="*.parquet").collect()}
    assert again == first
    assert sum(v for (_, k), v in first.items() if k == "global") == 6
    assert sum(v for (_, k), v in first.items() if k == "us") == 6


def test_live_totals_survive_restart(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/cp"
    d = dt.datetime(2021, 2, 20, 23, 59, 30, tzinfo=UTC)
    first = [(0, 0, d, "global", "3"), (1, 0, d, "dk", "2"), (2, 0, d, "DK", "1")]
    second = [(0, 1, d + dt.timedelta(minutes=1), "global", "4"), (3, 0, d, "global", "3")]
    _land(spark, source, first, COUNT_MESSAGE_SCHEMA)
    jobs.run_daily_totals(spark, source, table, checkpoint, pattern="*.parquet")
    _land(spark, source, second, COUNT_MESSAGE_SCHEMA)
    got = {(r.day, r.code): r.tweets for r in
           jobs.run_daily_totals(spark, source, table, checkpoint, pattern="*.parquet").collect()}
    assert got == {("02-20-2021", "GLOBAL"): 6, ("02-20-2021", "DK"): 3, ("02-21-2021", "GLOBAL"): 4}


def test_summed_log_drops_non_positive_sums(spark):
    log = spark.createDataFrame(
        [(dt.datetime(2021, 2, 1, tzinfo=UTC), "dk", "2", 0),
         (dt.datetime(2021, 2, 1, tzinfo=UTC), "dk", "1", 1)],
        "timestamp timestamp, key string, value string, batch_id bigint")
    got = post_stream.summed_count_log(log).select("key", F.col("value")).collect()
    assert [(r.key, r.value) for r in got] == [("dk", 3)]


def test_folder_table_streams_like_a_single_file(spark, scratch):
    d = dt.datetime(2021, 3, 1, tzinfo=UTC)
    rows = [_post(i, d + dt.timedelta(minutes=11 * i), f"w{i % 5} shared", "SE", partition=i % 3)
            for i in range(60)]
    single, split = f"{scratch}/single", f"{scratch}/split"
    spark.createDataFrame(rows, POST_MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/one")
    os.makedirs(single)
    shutil.copy(next(Path(f"{scratch}/one").glob("part-*.parquet")), f"{single}/post_messages.parquet")
    spark.createDataFrame(rows, POST_MESSAGE_SCHEMA).repartition(4).write.parquet(
        f"{split}/post_messages.parquet")
    from_file = _words(jobs.daily_word_counts(spark, single))
    from_folder = _words(jobs.daily_word_counts(spark, split))
    assert from_file == from_folder
    assert from_file[("shared", "03-01-2021")] == 60


def test_word_count_updates_match_a_batch_replay(spark, scratch):
    """Each batch emits exactly the (day, word) totals it changed, with the batch job's value."""
    from caseflow.plans.posts import daily_word_counts_batch

    d8 = dt.datetime(2020, 12, 8, tzinfo=UTC)
    d9 = dt.datetime(2020, 12, 9, tzinfo=UTC)
    copy = _post(1, d8.replace(hour=10, minute=5), "a")
    batches = [
        [_post(0, d8.replace(hour=10), "a b"), copy],
        # A re-delivered copy of offset 1, a new day, and a producer retry under a new offset.
        [copy, _post(2, d8.replace(hour=11), "b c"), _post(3, d9.replace(hour=1), "a"),
         _post(4, d8.replace(hour=11), "b c")],
        # Repeated words, a post without words, an unreadable payload, and a row for the day before.
        [_post(5, d9.replace(hour=2), "c c"), _post(6, d9.replace(hour=3), ""),
         (7, 0, d9.replace(hour=4), None, "not json {"), _post(8, d8.replace(hour=12), "d")],
    ]
    source = f"{scratch}/in"
    totals = []
    for index, rows in enumerate(batches):
        _land(spark, source, rows)
        prefix = f"{scratch}/prefix{index}"
        _land(spark, f"{prefix}/post_messages.parquet", [r for b in batches[:index + 1] for r in b])
        totals.append(_words(daily_word_counts_batch(spark, prefix)))
    jobs.run_word_counts(spark, source, f"{scratch}/words", f"{scratch}/cp", pattern="*.parquet",
                         updates_log=f"{scratch}/updates", max_files_per_trigger=1)
    updates = spark.read.schema("count bigint, word string, day string, batch_id bigint").parquet(
        f"{scratch}/updates")
    got = {}
    for r in updates.collect():
        got.setdefault(r.batch_id, {})[(r.word, r.day)] = r["count"]
    expected = {}
    for index, now in enumerate(totals):
        before = totals[index - 1] if index else {}
        changed = {key: n for key, n in now.items() if before.get(key) != n}
        if changed:
            expected[index] = changed
    assert sorted(expected) == [0, 1, 2]
    assert got == expected


def test_eviction_report_matches_a_replay_of_the_watermark(spark, scratch):
    """Per batch: the watermark in force, rows dropped because their day had closed, and the
    (day, word) totals held and forgotten, recomputed from the rows by hand."""
    lateness = dt.timedelta(minutes=10)
    d8 = dt.datetime(2020, 12, 8, tzinfo=UTC)
    d9, d10 = d8 + dt.timedelta(days=1), d8 + dt.timedelta(days=2)
    first = _post(2, d9.replace(hour=1), "a")
    batches = [
        [_post(0, d8.replace(hour=10), "a b"), _post(1, d8.replace(hour=11), "a")],
        [first, _post(3, d8.replace(hour=23), "c")],
        [_post(4, d8.replace(hour=12), "late"), _post(5, d9.replace(hour=2), "c"), first],
        [_post(6, d10.replace(hour=5), "x"), _post(7, d9.replace(hour=3), "y"),
         _post(8, d8.replace(hour=5), "z z"), (9, 0, d8.replace(hour=6), None, "broken {")],
    ]
    source = f"{scratch}/in"
    for rows in batches:
        _land(spark, source, rows)
    report = jobs.word_state_eviction(spark, source, f"{scratch}/words", f"{scratch}/cp",
                                      pattern="*.parquet", lateness="10 minutes",
                                      max_files_per_trigger=1)
    got = [(r.batch_id, r.watermark, r.input_rows, r.late_rows_dropped, r.state_rows,
            r.state_rows_removed) for r in report.orderBy("batch_id").collect()]

    def day_end(when):
        return dt.datetime(when.year, when.month, when.day, tzinfo=UTC) + dt.timedelta(days=1)

    def label(when):
        return when.strftime("%Y-%m-%dT%H:%M:%S.") + f"{when.microsecond // 1000:03d}Z"

    # A batch drops rows of days closed by the previous batch's watermark, then
    # forgets the totals of days its own watermark closes; so a row of a day
    # that closes in this batch still counts before the day's total is dropped.
    start = dt.datetime(1970, 1, 1, tzinfo=UTC)
    expected, state, seen, latest, previous = [], set(), set(), None, start
    counted = {}
    for batch_id, rows in enumerate(batches + [[]]):
        watermark = latest - lateness if latest else start
        late = [r for r in rows if day_end(r[2]) <= previous]
        for offset, partition, when, _, payload in rows:
            if day_end(when) <= previous or (partition, offset) in seen:
                continue
            seen.add((partition, offset))
            text = json.loads(payload)["text"] if payload.startswith("{\"") else None
            state |= {(word, day_end(when)) for word in (text or "").split()}
            for word in (text or "").split():
                key = (word, (day_end(when) - dt.timedelta(days=1)).strftime("%m-%d-%Y"))
                counted[key] = counted.get(key, 0) + 1
        removed = {key for key in state if key[1] <= watermark}
        state -= removed
        if rows or removed:
            expected.append((batch_id, label(watermark), len(rows), len(late), len(state),
                             len(removed)))
        latest = max([latest or watermark] + [r[2] for r in rows])
        previous = watermark
    assert [row[3] for row in expected] == [0, 0, 0, 2, 0]
    assert got == expected
    assert _words(warehouse.read_table(spark, f"{scratch}/words", warehouse.WORD_SCHEMA)) == counted
    assert counted[("late", "12-08-2020")] == 1
