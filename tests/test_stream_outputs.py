"""Jobs over the post stream that keep tables right: surges, and posts all the way to stored reports. All posts are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from pathlib import Path

from caseflow.sources import count_log, warehouse
from caseflow.streaming import jobs, surges
from caseflow.streaming import posts as post_stream
from caseflow.streaming.sources import POST_MESSAGE_SCHEMA, post_message_stream

START = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


def _post(offset, hours, code):
    return offset, 0, START + dt.timedelta(hours=hours), None, json.dumps({"text": "word", "place": {"country_code": code}})


def _land(spark, folder, rows):
    spark.createDataFrame(rows, POST_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _surges(posts):
    hours = Counter((int(h), c.upper()) for h, c in posts if c is not None)
    rows = set()
    for (hour, code), n in hours.items():
        before = sum(hours[hour - i, code] for i in range(1, 25))
        rows.add((hour, code, n, before, n >= 5 and 24 * n > 3 * before))
    return rows


def test_late_posts_correct_published_surges(spark, scratch):
    rng = random.Random(6)
    posts = [(rng.choice([rng.uniform(0, 60), 30.5]), rng.choice(["us", "US", "de", "", None])) for _ in range(400)]
    posts += [(55.2, "us")] * 40 + [(1.5, "de")] * 30  # the last ones arrive two days late
    done = 0
    for cut in (150, 300, 440, len(posts)):
        rows = [_post(i, *posts[i]) for i in range(done, cut)]
        # Copies of a message that an earlier batch has counted add nothing.
        _land(spark, f"{scratch}/in", rows + rows[:3] + [_post(0, *posts[0])])
        done = cut
        query = surges.start_surge_watch(post_message_stream(spark, f"{scratch}/in", None), f"{scratch}/hours",
                                         f"{scratch}/surges", f"{scratch}/checkpoint")
        query.awaitTermination()
        got = {(round((r.hour.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600), *r[1:])
               for r in surges.read_surges(spark, f"{scratch}/surges").collect()}
        assert got == _surges(posts[:cut])


def test_a_replayed_batch_changes_nothing(spark, scratch):
    _land(spark, f"{scratch}/in", [_post(i, i % 30, "us") for i in range(100)])
    for name, schema, by in (("counted", post_stream.COUNTED_SCHEMA, ["range", "batch_id"]),
                             ("hours", surges.HOURS_SCHEMA, ["day", "batch_id"]), ("surges", surges.SURGE_SCHEMA, ["day"])):
        warehouse.ensure_table(spark, f"{scratch}/{name}", schema, by)
    write = surges.surge_writer(*[f"{scratch}/{name}" for name in ("hours", "surges", "counted")])
    batch = post_stream.parse_messages(spark.read.parquet(f"{scratch}/in"))
    results = []
    for _ in range(2):
        write(batch, 0)
        results.append(sorted(surges.read_surges(spark, f"{scratch}/surges").collect()))
    assert results[0] == results[1] and sum(r.posts for r in results[0]) == 100


HEADERS = (["Combined_Key", "Country_Region", "Confirmed"], ["Confirmed", "Combined_Key", "Country_Region"])


def _write_cases(folder, day, rows):
    names = HEADERS[day % 2]
    lines = [",".join(names), *(",".join(f'"{row[n]}"' for n in names) for row in rows)]
    Path(folder, f"02-{day:02}-2021.csv").write_text("\n".join(lines) + "\n")


def test_posts_to_report_resumes_and_keeps_values(spark, scratch):
    cases = Path(scratch, "cases")
    cases.mkdir()
    for day in (1, 2, 3, 5):
        _write_cases(cases, day, [{"Combined_Key": 'Ab, "C"'.replace('"', '""'), "Country_Region": " Ab", "Confirmed": 10 * day * day}])
    Path(scratch, "lookup.csv").write_text('iso2,Country_Region,code3,Population\nAB," Ab","",1000\n')
    warehouse.ensure_named_table(spark, "chained_report", warehouse.REPORT_SCHEMA, f"{scratch}/report")
    old = [("AB", None, "kept", 1, 1, 1, 1, None, day) for day in ("02-02-2021", "02-04-2021")]
    spark.createDataFrame(old, warehouse.REPORT_SCHEMA).write.insertInto("chained_report")

    def run():
        rows = jobs.run_posts_to_report(
            spark, post_message_stream(spark, f"{scratch}/in", None), f"{scratch}/log", f"{scratch}/checkpoint", str(cases),
            f"{scratch}/lookup.csv", "chained_report", dt.date(2021, 2, 2), dt.date(2021, 2, 5))
        return {(r.day[3:5], r.code): (r.country, r.code3, r.cases, r.new_cases, r.tweets) for r in rows.collect()}

    _land(spark, f"{scratch}/in", [_post(0, 24, "ab"), _post(1, 30, None), _post(2, 50, "AB")])
    assert run() == {
        ("02", "AB"): (" Ab", "", 40, 30, 1), ("02", "glo"): ("Global", "-1", 40, 30, 2),
        ("03", "AB"): (" Ab", "", 90, 50, 1), ("03", "glo"): ("Global", "-1", 90, 50, 1),
        # The fourth has no file, so neither it nor the day after is reported.
        ("04", "AB"): ("kept", None, 1, 1, 1)}
    _land(spark, f"{scratch}/in", [_post(2, 50, "AB"), _post(3, 25, "AB")])
    first = run()
    assert (first["02", "AB"][-1], first["02", "glo"][-1], first["03", "glo"][-1]) == (2, 3, 1) and run() == first
    days = {p.parent.parent.name for p in Path(scratch, "log").rglob("*.parquet")}
    assert days == {"day=02-02-2021", "day=02-03-2021"}


def test_a_day_of_a_topic_is_bounded_by_record_time():
    options = count_log.Topic("host:9092", "counts").read_options(START, START + dt.timedelta(days=1))
    assert (options["startingTimestamp"], options["endingTimestamp"]) == ("1612137600000", "1612224000000")
