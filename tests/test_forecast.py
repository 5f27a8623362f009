"""Case forecasts: what they may depend on, on made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

from caseflow.operators.forecast import forecasts, with_signals

FIRST = dt.date(2021, 2, 1)


def _forecasts(spark, cases, posts):
    series = spark.createDataFrame([(FIRST + dt.timedelta(days=d), c, c, n) for (d, c), n in cases.items()],
                                   "day_date date, country string, code string, new_cases long")
    daily = spark.createDataFrame([(FIRST + dt.timedelta(days=d), c, n) for (d, c), n in posts.items()],
                                  "day_date date, code string, tweets long")
    return {((r.day_date - FIRST).days, r.country): r.forecast for r in forecasts(with_signals(series, daily)).collect()}


def test_only_earlier_days_bear_on_a_forecast(spark):
    rng = random.Random(1)
    cases = {(d, c): None if rng.random() < 0.1 else 100 + 5 * d + rng.randint(-9, 9) for d in range(20) for c in "abc"}
    posts = {(d, c): rng.randint(1, 50) for d in range(20) for c in "ab" if d != 12}
    before = _forecasts(spark, cases, posts)
    assert before and all(math.isfinite(f) for f in before.values())
    late = {k: n and n * 7 for k, n in cases.items() if k[0] >= 15}
    after = _forecasts(spark, cases | late, posts | {k: 999 for k in posts if k[0] >= 15})
    assert all(abs(after[k] - f) < 1e-9 for k, f in before.items() if k[0] <= 15)
    assert any(abs(after[k] - f) > 1 for k, f in before.items() if k[0] > 15)
    # Earlier posts do bear on it.
    other = _forecasts(spark, cases, posts | {(14, "a"): 5000})
    assert other.get((15, "a")) != before.get((15, "a")) and (15, "a") in before
