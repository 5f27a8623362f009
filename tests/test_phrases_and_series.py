"""Two-word phrases and repaired case series against plain Python, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from caseflow.operators.cases import repaired_series
from caseflow.operators.phrases import word_phrases


def test_word_phrases(spark):
    rng = random.Random(1)
    words = ["Stay", "home", "ha", "isn't", "2", "é", "x_y", *"abcdefgh"]
    texts = [None, "", "word"] + ["".join(rng.choice(words) + rng.choice([" ", " \n\t", ", ", "  "])
                                          for _ in range(rng.randint(1, 12))) for _ in range(800)]
    texts += ["Stay home"] * 40 + ["ha ha ha"] * 30
    pairs = Counter()
    for text in texts:
        found = list(re.finditer("[a-z0-9_]+", (text or "").lower()))
        for one, two in zip(found, found[1:], strict=False):
            if re.fullmatch(r"[ \t\r\n]+", text.lower()[one.end():two.start()]):
                pairs[one.group(), two.group()] += 1
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    lifts = {(a, b, n): Fraction(n * sum(pairs.values()), first[a] * second[b]) for (a, b), n in pairs.items()}
    expected = {(*pair, round(float(lift), 9)) for pair, lift in lifts.items() if pair[2] >= 10 and lift >= 2}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {(*r[:3], round(r.lift, 9)) for r in word_phrases(frame, 10, 2).collect()} == expected
    assert ("ha", "ha", pairs["ha", "ha"]) in {row[:3] for row in expected}
    assert word_phrases(frame.limit(0)).count() == 0


def test_a_lift_exactly_at_the_limit_is_kept(spark):
    frame = spark.createDataFrame([("a b",)] * 3 + [("c d",)] * 27, "text string")
    found = {r.first_word: r.lift for r in word_phrases(frame, 3, 10).collect()}
    assert found == {"a": 10.0}


def test_repaired_series(spark):
    rng = random.Random(2)
    start = dt.date(2021, 2, 26)
    readings, rows = defaultdict(dict), []
    for day in range(9):
        date = start + dt.timedelta(days=day)
        for key, region in [("A , US", "A, US"), ("A,US", "A, US"), ("B", "B"), (None, None), ("C,  D ,E", "C, D, E")]:
            for _ in range(rng.choice([0, 1, 1, 2])):
                value = rng.choice([None, "n/a", str(rng.randint(0, 50)), f" {rng.randint(0, 50)}.7 "])
                rows.append((f"{date:%m-%d-%Y}.csv", key, "X", value))
                if region and value and value != "n/a":
                    readings[region][day] = max(readings[region].get(day, 0), int(float(value)))
    rows.append((f"{start + dt.timedelta(days=11):%m-%d-%Y}.csv", None, "X", "1"))  # the last file, without these regions
    expected = []
    for region, found in readings.items():
        filled = []
        for day in range(min(found), 12):
            filled.append(found.get(day, filled[-1] if filled else None))
        cases = [min(filled[i:]) for i in range(len(filled))]
        expected += [(region, start + dt.timedelta(days=min(found) + i), n, n - cases[i - 1] if i else None)
                     for i, n in enumerate(cases)]
    frame = spark.createDataFrame(rows, "source_file string, Combined_Key string, Country_Region string, Confirmed string")
    assert sorted(repaired_series(frame).collect(), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert repaired_series(frame.limit(0)).count() == 0
