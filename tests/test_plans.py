"""Physical plans: filters reach the scans, columns are pruned, work stays in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from caseflow.plans import cases, counts, posts
from tests.helpers import data_dir

DATA = "sf0.001"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_minute_counts_do_not_read_or_shuffle_post_keys(spark):
    text = plan_text(posts.minute_post_counts_batch(spark, data_dir(DATA)))
    scans = scans_of(text, "post_messages")
    assert len(scans) == 1
    assert "msg_key" not in scans[0]
    exchanges = re.findall(r"Exchange\n.*?Arguments: (hashpartitioning\([^\n]*)", text, re.S)
    assert not any("text" in e for e in exchanges)


@pytest.mark.parametrize("query", [
    posts.rising_words, posts.daily_vocabulary_size, posts.minute_post_counts_batch,
    posts.daily_top_words, posts.daily_post_totals, posts.daily_country_post_counts,
    posts.minute_global_counts, posts.minute_country_counts, posts.located_posts,
    posts.post_tokens, posts.word_frequency, posts.classified_messages, posts.approx_top_words,
    posts.minute_volume_quantiles, counts.count_log_reconciliation,
])
def test_post_queries_scan_and_parse_once(spark, query):
    text = plan_text(query(spark, data_dir(DATA)))
    assert len(scans_of(text, "post_messages")) == 1
    assert len(re.findall(r"parseJson", text)) == 1


def test_top_words_limit_rows_before_the_shuffle(spark):
    text = plan_text(posts.daily_top_words(spark, data_dir(DATA)))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("query", [
    posts.post_ingest, posts.classified_messages, posts.daily_top_words, posts.rising_words, posts.minute_post_counts_batch,
    posts.daily_vocabulary_size, posts.approx_daily_vocabulary, posts.late_post_audit,
    counts.merge_partial_counts, cases.country_case_series, cases.snapshot_quality_audit,
    
    posts.daily_post_totals, posts.daily_country_post_counts, posts.minute_global_counts,
    posts.minute_country_counts, posts.located_posts, posts.post_tokens, posts.word_frequency,
    posts.minute_volume_quantiles, counts.count_log_reconciliation, counts.count_log_validation,
    counts.count_codes_without_country, cases.country_case_delta, cases.region_case_deltas,
    cases.lenient_confirmed,
])
def test_no_python_in_the_plan(spark, query):
    text = plan_text(query(spark, data_dir(DATA)))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", text)
