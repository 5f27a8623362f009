"""Each query against its DuckDB reference SQL, on a regular and a deliberately dirty data folder."""

from __future__ import annotations

import pytest

from caseflow.plans import associations, cases, counts, posts
from caseflow.streaming import jobs as stream_jobs
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, reference_sql, spark_rows

QUERIES = {
    "late_post_audit": (posts.late_post_audit, "plans/late_post_audit.sql"),
    "merge_partial_counts": (counts.merge_partial_counts, "plans/merge_partial_counts.sql"),
    "count_log_day_scan": (counts.count_log_day_scan, "plans/count_log_day_scan.sql"),
    "count_log_validation": (counts.count_log_validation, "plans/count_log_validation.sql"),
    "count_codes_without_country": (counts.count_codes_without_country,
                                    "plans/count_codes_without_country.sql"),
    "lenient_confirmed": (cases.lenient_confirmed, "plans/lenient_confirmed.sql"),
    "snapshot_day_pairs": (cases.snapshot_day_pairs, "plans/snapshot_day_pairs.sql"),
    "country_case_delta": (cases.country_case_delta, "plans/country_case_delta.sql"),
    "country_case_series": (cases.country_case_series, "plans/country_case_series.sql"),
    "country_level_lookup": (cases.country_level_lookup, "plans/country_level_lookup.sql"),
    "snapshot_quality_audit": (cases.snapshot_quality_audit, "plans/snapshot_quality_audit.sql"),
    "lookup_coverage_audit": (cases.lookup_coverage_audit, "plans/lookup_coverage_audit.sql"),
    "count_log_reconciliation": (counts.count_log_reconciliation, "plans/count_log_reconciliation.sql"),
    "country_signature_words": (associations.country_signature_words, "plans/country_signature_words.sql"),
    "words_tracking_cases": (associations.words_tracking_cases, "plans/words_tracking_cases.sql"),
    "count_log_compaction_job": (stream_jobs.count_log_compaction_job, "streaming/count_log_compaction.sql"),
    "word_phrases": (associations.word_phrases, "plans/word_phrases.sql"),
    "case_series_repair": (cases.case_series_repair, "plans/case_series_repair.sql"),
    "minute_post_counts": (stream_jobs.minute_post_counts, "streaming/minute_post_counts.sql"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    query, sql_path = QUERIES[name]
    result = query(spark, data_dir(folder))
    expected = duckdb_rows(reference_sql(sql_path), data_dir(folder), result.columns)
    assert_same_rows(spark_rows(result), expected, f"{name} on {folder}")
