"""Forecasting cases from the stored inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label
from caseflow.operators import cases, counts, forecast
from caseflow.sources.tables import case_snapshots, count_messages, country_lookup

# Queries of this module that take (spark, data folder) and nothing else.
QUERY_NAMES = ("case_forecast_job",)


def case_forecast_job(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2021, 2, 22),
                      last: dt.date = dt.date(2021, 2, 28)) -> DataFrame:
    """Each country's new cases from ``first`` through ``last`` beside their forecast from the days before.

    Posts of a country are those of its code in the lookup; one without a code is
    forecast from its cases alone.
    """
    codes = (cases.country_level(country_lookup(spark, data_dir)).groupBy(F.col("Country_Region").alias("country"))
             .agg(F.min("iso2").alias("code")))
    series = cases.country_deltas(case_snapshots(spark, data_dir)).where(F.col("day_date") <= last)
    posts = counts.merge_partial_counts(count_messages(spark, data_dir))
    rows = forecast.forecasts(forecast.with_signals(series.join(codes, "country", "left"), posts))
    return rows.where(F.col("day_date").between(first, last)).select(
        day_label("day_date").alias("day"), "country", "new_cases", "previous", "forecast")
