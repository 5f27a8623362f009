"""SQL over the registered views agrees with the DataFrame queries."""

from __future__ import annotations

from caseflow.plans import counts, posts
from caseflow.sources.views import VIEW_NAMES, register_views
from tests.helpers import assert_same_rows, data_dir, spark_rows


def test_views_answer_sql(spark):
    names = register_views(spark, data_dir("sf0.01"), prefix="t_")
    assert names == ["t_" + n for n in VIEW_NAMES]
    located = spark.sql(
        "SELECT msg_partition, msg_offset, ts, country_code FROM t_posts WHERE country_code IS NOT NULL")
    assert_same_rows(spark_rows(located), spark_rows(posts.located_posts(spark, data_dir("sf0.01"))),
                     "located posts")
    merged = spark.sql("SELECT day, code, tweets FROM t_daily_counts")
    assert_same_rows(spark_rows(merged), spark_rows(counts.merge_partial_counts(spark, data_dir("sf0.01"))),
                     "daily counts")
    reasons = {r.reason for r in spark.sql("SELECT DISTINCT reason FROM t_post_quarantine").collect()}
    assert reasons <= {"null", "empty", "malformed", "schema"}
