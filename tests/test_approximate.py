"""Approximate queries against brute-force exact answers, checked by their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from caseflow.operators import heavy_hitters
from caseflow.plans import posts
from tests.helpers import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_words_within_bounds(spark, folder):
    k, error = 20, 0.001
    exact = posts.daily_word_counts_batch(spark, data_dir(folder)).toPandas()
    approx = posts.approx_top_words(spark, data_dir(folder), k, error).toPandas()
    for day, group in exact.groupby("day"):
        counts = dict(zip(group.word, group["count"]))
        total = group["count"].sum()
        ordered = sorted(counts.values(), reverse=True)
        c_k = ordered[min(k, len(ordered)) - 1]
        listed = approx[approx.day == day]
        assert len(listed) <= k
        assert listed.word.is_unique
        for word, estimate in zip(listed.word, listed.count_estimate):
            assert abs(estimate - counts[word]) <= error * total
            assert counts[word] >= c_k - 2 * error * total
        must = {w for w, c in counts.items() if c > c_k + 2 * error * total}
        assert must <= set(listed.word)


def _estimates(spark, words, k, error):
    occurrences = spark.createDataFrame([(1, w) for w in words], "day_date int, word string").repartition(4)
    return {r.word: r.count_estimate for r in heavy_hitters.estimated_top(occurrences, k, error).collect()}


def test_estimates_are_exact_when_small(spark):
    # Made-up words: fewer distinct words than counters, so nothing is cut.
    assert _estimates(spark, ["a"] * 5 + ["b"] * 3 + ["c"], 10, 0.1) == {"a": 5, "b": 3, "c": 1}


def test_error_bound_under_pressure(spark):
    # Made-up stream: many rare words around a few frequent ones, far more words than counters.
    words = ["hot" if i % 3 == 0 else "warm" if i % 7 == 0 else f"rare{i}" for i in range(4000)]
    exact = pd.Series(words).value_counts().to_dict()
    got = _estimates(spark, words, 20, 0.02)
    assert {"hot", "warm"} <= set(got)
    for word, estimate in got.items():
        assert abs(estimate - exact[word]) <= 0.02 * len(words)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_vocabulary_within_five_percent(spark, folder):
    exact = posts.daily_vocabulary_size(spark, data_dir(folder)).toPandas().set_index("day")["words"]
    approx = posts.approx_daily_vocabulary(spark, data_dir(folder)).toPandas().set_index("day")["words_estimate"]
    assert set(exact.index) == set(approx.index)
    for day, words in exact.items():
        assert abs(approx[day] - words) <= 0.05 * words


@pytest.mark.parametrize("folder", FOLDERS)
def test_minute_quantiles_within_rank_error(spark, folder):
    minutes = posts.minute_global_counts(spark, data_dir(folder)).toPandas()
    minutes["day"] = minutes.minute.dt.strftime("%m-%d-%Y")
    got = posts.minute_volume_quantiles(spark, data_dir(folder)).toPandas().set_index("day")
    assert len(got) == 28
    for day, row in got.iterrows():
        values = minutes.loc[minutes.day == day, "posts"].tolist()
        values = sorted(values + [0] * (1440 - len(values)))
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = q * 1440
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (day, name)
            assert min(abs(r - target) for r in ranks) <= 14
