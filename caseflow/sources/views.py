"""Named views for Spark SQL over one data folder.

``register_views`` names the input tables and the main derived relations as
temporary views, so analysts can write ``spark.sql`` against them; the views
are plans, not copies, and Catalyst optimizes each query as a whole.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from caseflow.operators import cases, counts
from caseflow.sources import posts, tables

VIEW_NAMES = (
    "post_messages", "count_messages", "case_snapshots", "country_lookup",
    "posts", "post_quarantine", "daily_counts", "country_level_lookup",
)


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the views of :data:`VIEW_NAMES` (with ``prefix``); returns their names.

    ``posts`` are the distinct valid posts, ``post_quarantine`` the distinct
    invalid messages with their reason, and ``daily_counts`` the count topic
    summed per UTC day and upper-cased code.
    """
    messages = tables.post_messages(spark, data_dir)
    views = {
        "post_messages": messages,
        "count_messages": tables.count_messages(spark, data_dir),
        "case_snapshots": tables.case_snapshots(spark, data_dir),
        "country_lookup": tables.country_lookup(spark, data_dir),
        "posts": posts.distinct_posts(messages),
        "post_quarantine": posts.quarantined(posts.distinct_messages(messages)),
        "daily_counts": counts.merge_partial_counts(tables.count_messages(spark, data_dir)),
        "country_level_lookup": cases.country_level(tables.country_lookup(spark, data_dir)),
    }
    names = []
    for name, frame in views.items():
        frame.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
