"""Column expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow.functions import (
    day_label,
    is_strict_integer,
    lenient_integer,
    minute_start,
    parse_day_label,
    parse_run_date,
    ratio_cents,
    tokens,
    utc_date,
)
from caseflow.sources.posts import parse_messages


def test_tokens_are_ascii_runs_after_unicode_lowercasing(spark):
    df = spark.createDataFrame(
        [("COVID-19 isn't over! #Stay_Home café https://t.co/x",),
         ("Stay-Home isn't #Mask_Up café 2",),
         ("İstanbul",),
         ("!!!",),
         (None,)], "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got[0] == ["covid", "19", "isn", "t", "over", "stay_home", "caf", "https", "t", "co", "x"]
    assert got[1] == ["stay", "home", "isn", "t", "mask_up", "caf", "2"]
    # 'İ' lower-cases to 'i' plus a combining dot, which separates words.
    assert got[2] == ["i", "stanbul"]
    assert got[3] == []
    assert got[4] is None


def test_lenient_integer(spark):
    cases = [(" 12 ", 12), ("12.7", 12), ("-12.7", -12), ("+5", 5), ("1e3", None), ("abc", None),
             ("", None), (None, None), (".5", None), ("12.", 12), ("n/a", None),
             ("99999999999999999999", None), ("-0.5", 0)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(lenient_integer("c")).collect()]
    assert got == [e for _, e in cases]


def test_strict_integer_check(spark):
    cases = [("12", True), ("+5", True), ("-0012", True), (" 12", False), ("12.0", False),
             ("1e3", False), ("", False), ("99999999999999999999", False), ("9223372036854775807", True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(is_strict_integer("c")).collect()]
    assert got == [e for _, e in cases]


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    cases = [(23, 40, "0.58"), (201, 200, "1.01"), (1, 0, "0.00"), (None, 3, "0.00"), (5, None, "0.00"),
             (-5, 2, "-2.50"), (-1, 200, "-0.01"), (1, 3, "0.33"), (2, 3, "0.67"), (-1, 400, "0.00"),
             (10**15, 7, "142857142857142.86")]
    df = spark.createDataFrame([(n, t) for n, t, _ in cases], "n bigint, t bigint")
    got = [r[0] for r in df.select(ratio_cents("n", "t")).collect()]
    assert got == [Decimal(e) for _, _, e in cases]


def test_utc_days_and_minutes_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2021, 2, 1, 0, 30, 59, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            day_label(utc_date("ts")).alias("day"), F.unix_seconds(minute_start("ts")).alias("m")).first()
        assert row.day == "02-01-2021"
        assert row.m == int(dt.datetime(2021, 2, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_labels_parse_strictly(spark):
    row = spark.range(1).select(parse_day_label(F.lit("02-30-2021")).alias("bad"),
                                parse_day_label(F.lit("12-31-2020")).alias("good")).first()
    assert row.bad is None
    assert row.good == dt.date(2020, 12, 31)
    assert parse_run_date("01-01-2021") - dt.timedelta(days=1) == dt.date(2020, 12, 31)
    with pytest.raises(ValueError):
        parse_run_date("02-30-2021")


# Made-up payloads covering each kind of defect the post topic can carry.
PAYLOADS = [
    ('{"text":"a","place":{"country_code":"DK"}}', None, "a", "DK"),
    (' {"text":"a"} \n', None, "a", None),
    ('{"x":1}', None, None, None),
    ('{"text":"a","place":{}}', None, "a", None),
    ('{"text":"a","place":{"country_code":""}}', None, "a", ""),
    ('{"text":"a","place":null}', None, "a", None),
    ('{"text":5}', None, "5", None),
    ('{"text":null}', None, None, None),
    ('{"text":"a","place":{"country_code":null}}', None, "a", None),
    ('{"text":"a","place":"dk"}', "schema", None, None),
    ('{"text":true}', "schema", None, None),
    ('{"text":["a"]}', "schema", None, None),
    ('{"text":{"b":1}}', "schema", None, None),
    ('{"text": 1e3}', None, "1e3", None),
    ('{"user":{"text":2.5}, "text":1.50}', None, "1.50", None),
    ('{"text":', "malformed", None, None),
    ('{text:"a"}', "malformed", None, None),
    ('{"text":"a"} x', "malformed", None, None),
    ('{"text":"a"}{"b":1}', "malformed", None, None),
    ('{"a":1}] [{"b":2}', "malformed", None, None),
    ('{"a":1},{"b":2}', "malformed", None, None),
    ('{"text":"a",}', "malformed", None, None),
    ('["a"]', "malformed", None, None),
    ('"text"', "malformed", None, None),
    ("", "empty", None, None),
    ("   \t", "empty", None, None),
    (None, "null", None, None),
]


def test_payload_classification(spark):
    rows = [(0, i, dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc), None, p)
            for i, (p, _, _, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(
        rows, "msg_partition int, msg_offset bigint, ts timestamp, msg_key string, payload string")
    got = {r.msg_offset: (r.reason, r.text, r.country_code)
           for r in parse_messages(df).collect()}
    for i, (payload, reason, text, code) in enumerate(PAYLOADS):
        assert got[i] == (reason, text, code), payload


def test_numeric_text_stays_as_written(spark):
    # Made-up payloads: equal numbers in inner objects, escaped names, and brackets inside strings.
    cases = [('{"user":{"text":1e0},"text":1}', "1"), ('{"te\\u0078t":1.50}', "1.50"), ('{"text" : -0 }', "-0"),
             ('{"a":"\\"}{\\\\","b":["text",{"text":7.0}],"text":7}', "7"), ('{"a":"text","text":1E+2,"b":3}', "1E+2"),
             ('{"text":"5.0"}', "5.0"), ('{"text":12345678901234567890.10}', "12345678901234567890.10"),
             ('{"text":1,"text":2}', None)]
    rows = [(i, 0, dt.datetime(2021, 2, 1), None, payload) for i, (payload, _) in enumerate(cases)]
    messages = spark.createDataFrame(
        rows, "msg_offset bigint, msg_partition int, ts timestamp, msg_key string, payload string")
    found = {r.msg_offset: (r.text, r.reason) for r in parse_messages(messages).collect()}
    assert [found[i] for i in range(len(cases))] == [
        (text, None if text else "malformed") for _, text in cases]
