"""A small hand-worked day: word counts, the count log and the report, row for row.

The rows are invented: nine posts around one report day, two daily case
files and a lookup. The expected results were worked out by hand from the
rules of each job.
"""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from caseflow.operators import posts as ops
from caseflow.sources.posts import distinct_messages, valid_posts
from caseflow.streaming.jobs import run_post_stream_job

UTC = dt.timezone.utc

POSTS = [
    ("2020-12-08 10:00:05", '{"text":"Stay home, stay SAFE","place":{"country_code":"DK"}}'),
    ("2020-12-08 10:00:20", '{"text":"COVID-19 isn\'t over","place":{"country_code":"US"}}'),
    ("2020-12-08 10:00:40", '{"text":"#covid café","place":{"country_code":"us"}}'),
    ("2020-12-08 10:00:59", '{"text":"stay_home","place":null}'),
    ("2020-12-08 10:01:00", '{"text":"!!!","place":{"country_code":"US"},"id":5}'),
    ("2020-12-08 10:03:10", '{"text":"home"}'),
    ("2020-12-08 10:03:30", '{"text":"safe","place":{"country_code":"SE"}}'),
    ("2020-12-08 23:59:30", '{"text":"covid","place":{"country_code":"DK"}}'),
    ("2020-12-09 00:00:10", '{"text":"Covid","place":{"country_code":"DK"}}'),
]

PREVIOUS = [
    ("Denmark", "Denmark", "100"), ("Faroe Islands, Denmark", "Denmark", "10"),
    ("Kings, New York, US", "US", "1000"), ("Cook, Illinois, US", "US", None),
    ("Clark, Nevada, US", "US", "40"), ("Namibia", "Namibia", "50"), ("Iceland", "Iceland", "abc"),
    ("Cruise Ship", "Cruise Ship", "7"), ("Atlantis", "Atlantis", "1"),
]
CURRENT = [
    ("Denmark", "Denmark", "130"), ("Faroe Islands, Denmark", "Denmark", "11"),
    ("Kings, New York, US", "US", "1100"), ("Cook, Illinois, US", "US", "500"),
    ("Travis, Texas, US", "US", "70"), ("Namibia", "Namibia", "45"), ("Iceland", "Iceland", "20.7"),
    ("Cruise Ship", "Cruise Ship", "9"), ("Atlantis", "Atlantis", "2"),
]
LOOKUP = [
    ("DK", "208", None, "Denmark", "5800000"), ("FO", "234", "Faroe Islands", "Denmark", "49000"),
    ("US", "840", None, "US", "330000000"), ("NA", "516", None, "Namibia", "2500000"),
    ("IS", "352", None, "Iceland", None), ("SE", "752", None, "Sweden", "10000000"),
    (None, None, None, "Cruise Ship", None),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(0, i, _ts(t), None, p) for i, (t, p) in enumerate(POSTS)]
    messages = spark.createDataFrame(
        rows, "msg_partition int, msg_offset bigint, ts timestamp, msg_key string, payload string")
    return valid_posts(distinct_messages(messages))


def test_word_counts(posts):
    got = {(r.word, r.day): r["count"] for r in ops.daily_word_counts(posts).collect()}
    assert got == {
        ("covid", "12-08-2020"): 3, ("stay", "12-08-2020"): 2, ("home", "12-08-2020"): 2,
        ("safe", "12-08-2020"): 2, ("19", "12-08-2020"): 1, ("isn", "12-08-2020"): 1,
        ("t", "12-08-2020"): 1, ("over", "12-08-2020"): 1, ("caf", "12-08-2020"): 1,
        ("stay_home", "12-08-2020"): 1, ("covid", "12-09-2020"): 1,
    }


def test_count_log(posts):
    got = sorted((r.timestamp.replace(tzinfo=None), r.key, r.value)
                 for r in ops.minute_count_log(posts).collect())
    m = dt.datetime
    assert got == sorted([
        (m(2020, 12, 8, 10, 0), "dk", "1"), (m(2020, 12, 8, 10, 0), "us", "1"),
        (m(2020, 12, 8, 10, 0), "us", "1"), (m(2020, 12, 8, 10, 0), "global", "4"),
        (m(2020, 12, 8, 10, 1), "us", "1"), (m(2020, 12, 8, 10, 1), "global", "1"),
        (m(2020, 12, 8, 10, 3), "se", "1"), (m(2020, 12, 8, 10, 3), "global", "2"),
        (m(2020, 12, 8, 23, 59), "dk", "1"), (m(2020, 12, 8, 23, 59), "global", "1"),
        (m(2020, 12, 9, 0, 0), "dk", "1"), (m(2020, 12, 9, 0, 0), "global", "1"),
    ])


def _write_csv_inputs(folder):
    # The daily files and the lookup as CSV, with columns in another order in
    # one file; readers bind columns by header name, one file per day.
    def write(name, header, rows):
        with open(f"{folder}/{name}", "w", newline="") as fh:
            out = csv.writer(fh)
            out.writerow(header)
            for row in rows:
                out.writerow(["" if v is None else v for v in row])

    write("12-07-2020.csv", ["Combined_Key", "Country_Region", "Confirmed"], PREVIOUS)
    write("12-08-2020.csv", ["Confirmed", "Combined_Key", "Country_Region"], [(c, k, r) for k, r, c in CURRENT])
    write("lookup.csv", ["iso2", "code3", "Province_State", "Country_Region", "Population"], LOOKUP)
