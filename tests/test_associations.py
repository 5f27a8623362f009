"""Words typical of countries and words that follow case numbers, against plain Python on made-up posts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from caseflow.operators.associations import _fraction_digits, signature_words, words_tracking


def test_signature_words_compare_exact_fractions(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, 0, rng.choice(["us", "US", "de", "", None, "Zz"]), " ".join(rng.choices(words, k=rng.randint(0, 6))) or None)
            for i in range(3000)]
    located = [(code.upper(), set((text or "").split())) for *_, code, text in rows if code]
    sizes, everywhere = Counter(c for c, _ in located), Counter(w for _, ws in located for w in ws)
    own = Counter((c, w) for c, ws in located for w in ws)
    want = set()
    for code in sizes:
        lifts = [(Fraction(n * len(located), everywhere[w] * sizes[code]), n, w) for (c, w), n in own.items() if c == code and n >= 5]
        ranked = sorted((x for x in lifts if x[0] > 1), key=lambda x: (-x[0], -x[1], x[2]))[:7]
        want |= {(code, i, w, n, everywhere[w], round(float(lift), 9)) for i, (lift, n, w) in enumerate(ranked, 1)}
    frame = spark.createDataFrame(rows, "msg_offset long, msg_partition int, country_code string, text string")
    got = {(*r[:5], round(r.lift, 9)) for r in signature_words(frame, k=7).collect()}
    assert len(want) > 15 and got == want
    assert signature_words(frame.limit(0)).count() == 0


def test_fractions_that_floating_point_cannot_tell_apart_are_ordered(spark):
    n = 99_999_999_977
    pairs = [(n - 1, n), (n - 2, n - 1), (1, 3), (2, 6), (n, n), (n - 3, n - 2), (n // 7, n)]
    frame = spark.createDataFrame(pairs, "a long, b long")
    rows = frame.select("a", "b", *[d.alias(f"d{i}") for i, d in enumerate(_fraction_digits("a", "b"))]).collect()
    assert [Fraction(r.a, r.b) for r in sorted(rows, key=lambda r: r[2:])] == sorted(Fraction(a, b) for a, b in pairs)


def test_correlation_from_sums_equals_a_dense_one(spark):
    rng = random.Random(4)
    days = [dt.date(2021, 2, i) for i in range(1, 15)]
    counts = [(d, f"w{w}", rng.randint(1, 50)) for d in days for w in range(12) if rng.random() < 0.7]
    counts += [(dt.date(2021, 3, 1), "w0", 7)]
    cases = [(d, None if i == 5 else rng.randint(-10, 10**6)) for i, d in enumerate(days)]
    frame = spark.createDataFrame(counts, "day_date date, word string, count long")
    got = {r.word: r for r in words_tracking(frame, spark.createDataFrame(cases, "day_date date, new_cases long"), 6).collect()}
    used = [(d, n) for d, n in cases if n is not None]
    for word in {c[1] for c in counts}:
        own = {d: n for d, w, n in counts if w == word}
        present = [d for d, _ in used if d in own]
        assert (word in got) == (len(present) >= 6)
        if word in got:
            share = [own.get(d, 0) / sum(n for e, _, n in counts if e == d) for d, _ in used]
            assert (got[word].days, got[word].occurrences) == (len(present), sum(own[d] for d in present))
            assert got[word].correlation == pytest.approx(np.corrcoef(share, [n for _, n in used])[0, 1], abs=1e-9)


def test_a_series_that_never_changes_has_no_correlation(spark):
    days = [dt.date(2021, 2, i) for i in range(1, 5)]
    frame = spark.createDataFrame([(d, "only", 3 + i) for i, d in enumerate(days)], "day_date date, word string, count long")
    cases = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day_date date, new_cases long")
    assert words_tracking(frame, cases, 1).first().correlation is None
