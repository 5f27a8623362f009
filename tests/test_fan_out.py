"""Outputs fed together from one reading of the post stream, and the compacted count log. All records are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from caseflow.sources import count_log
from caseflow.streaming import fan_out
from caseflow.streaming import posts as post_stream
from caseflow.streaming.sources import (
    POST_MESSAGE_SCHEMA,
    post_message_stream,
)

START = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows, schema=POST_MESSAGE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _batches(seed, number):
    """Batches of messages over three days, some of them late, invalid, or delivered before."""
    rng = random.Random(seed)
    batches, sent = [], []
    for _ in range(number):
        batch = []
        for _ in range(30):
            code = rng.choice(["us", "US", "de", None])
            payload = rng.choice([json.dumps({"text": " ".join(rng.choices("abc", k=rng.randrange(4))),
                                              "place": {"country_code": code}})] * 4 + ["{broken"])
            message = (len(sent) + len(batch), 0, START + dt.timedelta(minutes=rng.choice([5, 6, 2000, 4000])), None, payload)
            batch.append(message)
        batches.append(batch + rng.sample(sent + batch, 5))
        sent += batch
    return batches, sent


def _run(spark, scratch):
    query = fan_out.start_fan_out(post_message_stream(spark, f"{scratch}/in", None, 1), f"{scratch}/out",
                                  f"{scratch}/checkpoint")
    query.awaitTermination()


def _outputs(spark, scratch):
    out = f"{scratch}/out"
    words = {(r.day, r.word): r["count"] for r in fan_out.read_word_counts(spark, out).collect()}
    minutes = {(r.timestamp.replace(tzinfo=dt.timezone.utc), r.key): r.value for r in
               post_stream.summed_count_log(count_log.read_count_log(spark, f"{out}/count_log")).collect()}
    aside = sorted(r.msg_offset for r in
                   spark.read.schema(post_stream.QUARANTINE_SCHEMA).parquet(f"{out}/quarantine").collect())
    return words, minutes, aside


def _expected(messages):
    words, minutes, aside = Counter(), Counter(), []
    for offset, _, ts, _, payload in messages:
        if payload == "{broken":
            aside.append(offset)
            continue
        post = json.loads(payload)
        words.update((ts.strftime("%m-%d-%Y"), word) for word in post["text"].split())
        code = post["place"]["country_code"]
        minutes.update((ts, key) for key in ["global"] + ([code.lower()] if code else []))
    return dict(words), dict(minutes), aside


def _ledger_row(number, messages):
    words, minutes, aside = _expected(messages)
    return number, len(messages), len(aside), sum(words.values()), len(words), len(minutes)


@pytest.mark.parametrize("stopped_at", ["publish_counts", "set_aside", "remember"])
def test_a_stop_between_outputs_leaves_no_trace(spark, scratch, monkeypatch, stopped_at):
    monkeypatch.setattr(fan_out, "BATCHES_PER_FOLD", 2)
    batches, sent = _batches(3, 3)
    whole = getattr(post_stream, stopped_at)

    def broken(rows, batch_id, folder):
        raise RuntimeError("stopped on purpose")

    for number, batch in enumerate(batches):
        _land(spark, f"{scratch}/in", batch)
        if number == 1:  # the batch that also folds words into their days
            monkeypatch.setattr(post_stream, stopped_at, broken)
            with pytest.raises(Exception, match="stopped on purpose"):
                _run(spark, scratch)
            monkeypatch.setattr(post_stream, stopped_at, whole)
        _run(spark, scratch)
        assert _outputs(spark, scratch) == _expected(sent[:30 * (number + 1)])
    ledger = sorted(tuple(row) for row in fan_out.read_ledger(spark, f"{scratch}/out").collect())
    assert ledger == [_ledger_row(n, sent[30 * n:30 * n + 30]) for n in range(3)]


def test_words_count_once_when_only_some_days_were_folded(spark, scratch, monkeypatch):
    monkeypatch.setattr(fan_out, "BATCHES_PER_FOLD", 2)
    batches, sent = _batches(5, 2)
    for batch in batches:
        _land(spark, f"{scratch}/in", batch)
        _run(spark, scratch)
    # As if the job had stopped after it moved the first of its days into place.
    days = sorted(Path(scratch, "out", "words").glob("day=*"))
    assert len(days) == 3
    for day in days[1:]:
        day.rename(Path(scratch, day.name))
    assert _outputs(spark, scratch)[0] == _expected(sent)[0]


def test_each_batch_is_read_once(spark, scratch):
    _land(spark, f"{scratch}/in", _batches(4, 1)[0][0])
    read = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    messages = post_message_stream(spark, f"{scratch}/in", None).mapInPandas(count, POST_MESSAGE_SCHEMA)
    fan_out.start_fan_out(messages, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert read.value == 35


def _counts(rng, first, n):
    return [(first + i, i % 2, START + dt.timedelta(seconds=rng.choice([0, 59, 60, 86399, 86400, 200000])),
             rng.choice(["us", "US", "", "global"]), rng.choice(["1", "007", "+12"])) for i in range(n)]
