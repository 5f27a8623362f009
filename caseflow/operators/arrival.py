"""How late messages arrive, measured against record offsets.

A message's lag is the largest record time among earlier offsets of its
topic partition minus its own record time (0 when negative or when there is
no earlier offset). That is a running maximum along each partition.

A window over a whole topic partition would put all of its history in one
task, so the running maximum is built in two levels: offsets are cut into
blocks of ``block_size``; a small per-block maximum gives, by a window over
blocks, the maximum of all earlier blocks; and a window inside each block
(at most ``block_size`` rows) gives the maximum of earlier offsets in the
same block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import day_label, utc_date

DEFAULT_BLOCK_SIZE = 100_000


def message_lags(messages: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``msg_partition, msg_offset, ts, lag_micros`` for distinct messages."""
    blocked = messages.select(
        "msg_partition", "msg_offset", "ts",
        F.floor(F.col("msg_offset") / F.lit(block_size)).alias("block"))
    block_max = blocked.groupBy("msg_partition", "block").agg(F.max("ts").alias("block_max"))
    earlier_blocks = Window.partitionBy("msg_partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    before_block = block_max.select(
        "msg_partition", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    earlier_in_block = Window.partitionBy("msg_partition", "block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    within = blocked.withColumn("before_in_block", F.max("ts").over(earlier_in_block))
    joined = within.join(before_block, ["msg_partition", "block"], "left")
    latest_before = F.greatest("before_block", "before_in_block")
    lag = F.unix_micros(latest_before) - F.unix_micros(F.col("ts"))
    return joined.select(
        "msg_partition", "msg_offset", "ts",
        F.when(latest_before.isNull() | (lag < 0), F.lit(0)).otherwise(lag).cast("bigint").alias("lag_micros"))


def late_message_audit(messages: DataFrame, threshold_seconds: int = 600,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per UTC day of a message's own time: messages, late messages, and the largest lag."""
    lags = message_lags(messages, block_size)
    threshold = threshold_seconds * 1_000_000
    return (lags.groupBy(utc_date("ts").alias("day_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_micros") > threshold, 1)).alias("late"),
        F.max("lag_micros").alias("max_lag"))
        .select(day_label("day_date").alias("day"), "messages", "late",
                F.floor(F.col("max_lag") / 1_000_000).cast("bigint").alias("max_lag_seconds")))
