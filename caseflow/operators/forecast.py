"""Forecasts of each country's new cases, one day ahead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a forecast is a weighted sum of: the latest value, the line through the latest
# fourteen, the mean of the latest seven, and how far the last day's posts were above
# their usual number, as a share of that mean. It starts half way between the first two.
SIGNALS = ["latest", "trend", "usual", "by_posts"]
_AT_FIRST = np.array([0.5, 0.5, 0.0, 0.0])
# How many rows of evidence the start counts for.
_CAUTION = 1000.0
_EARLIER_DAYS = 7
_TREND_DAYS = 14


def with_signals(series: DataFrame, daily_posts: DataFrame) -> DataFrame:
    """Beside each country's known ``new_cases`` of a day the signals from the days before it.

    ``series`` has ``day_date``, ``country``, ``code`` and ``new_cases``, one row for each day
    and country; ``daily_posts`` has ``day_date``, ``code`` and ``tweets``. Rows with fewer than
    seven earlier known days are left out.
    """
    posts = daily_posts.select("code", F.date_add("day_date", 1).alias("day_date"), F.col("tweets").alias("posts"))
    known = series.where("new_cases IS NOT NULL").join(posts, ["day_date", "code"], "left")
    order = Window.partitionBy("country").orderBy("day_date")
    week, longer = order.rowsBetween(-_EARLIER_DAYS, -1), order.rowsBetween(-_TREND_DAYS, -1)
    rows = known.withColumn("place", F.row_number().over(order)).select(
        "day_date", "country", "new_cases", F.lag("new_cases").over(order).alias("previous"),
        F.avg("new_cases").over(week).alias("usual"), F.lag("new_cases", _EARLIER_DAYS).over(order).alias("back"),
        (F.regr_intercept("new_cases", "place").over(longer)
         + F.regr_slope("new_cases", "place").over(longer) * F.col("place")).alias("trend"),
        F.avg(F.abs("new_cases")).over(week).alias("size"), F.col("posts"), F.avg("posts").over(week).alias("usual_posts"))
    busier = F.coalesce(F.try_divide("posts", "usual_posts") - 1, F.lit(0.0))
    return rows.where("back IS NOT NULL").select(
        "day_date", "country", "new_cases", "previous", (1 / (F.col("size") + 1)).alias("scale"),
        F.col("previous").cast("double").alias("latest"), "trend", "usual",
        (F.col("usual") * F.least(busier, F.lit(2.0))).alias("by_posts"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _weights(sums: pd.Series) -> pd.Series:
    """Least-squares weights from the sums of products of all signals and the outcome."""
    def solve(values: np.ndarray | None) -> np.ndarray:
        if values is None:
            return _AT_FIRST
        table = np.asarray(values, float).reshape(len(SIGNALS), len(SIGNALS) + 1)
        products, outcome = table[:, :-1] + _CAUTION * np.eye(len(SIGNALS)), table[:, -1] + _CAUTION * _AT_FIRST
        return np.linalg.solve(products, outcome)

    return sums.map(solve)


def forecasts(rows: DataFrame) -> DataFrame:
    """Each row of :func:`with_signals` with its ``forecast``, learned from the days before its own.

    All countries share one set of weights a day, fitted on their values over their usual
    size. A day adds up to one row of sums, and the running total of earlier rows is all
    that a day's weights come from, so no later day can bear on them.
    """
    scaled = [F.col(s) * F.col("scale") for s in SIGNALS]
    # A value far off the usual, such as a late correction, counts no more than a doubling.
    ceiling = 2 * F.abs(F.col("usual") * F.col("scale")) + 1
    outcome = F.greatest(-ceiling, F.least(ceiling, F.col("new_cases") * F.col("scale")))
    products = [a * b for a in scaled for b in [*scaled, outcome]]
    names = [f"p{i}" for i in range(len(products))]
    days = rows.groupBy("day_date").agg(*[F.sum(p).alias(n) for p, n in zip(products, names, strict=True)])
    earlier = Window.orderBy("day_date").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    learned = days.select("day_date", *[F.sum(n).over(earlier).alias(n) for n in names]).select(
        "day_date", _weights(F.when(F.col("p0").isNotNull(), F.array(*names))).alias("weights"))
    forecast = sum(F.col("weights")[i] * F.col(s) for i, s in enumerate(SIGNALS))
    return rows.join(learned, "day_date").select("day_date", "country", "new_cases", "previous", forecast.alias("forecast"))
