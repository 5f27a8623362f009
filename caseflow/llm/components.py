"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import saved


def _nearest(edges: DataFrame, toward_smaller: bool) -> DataFrame:
    """Each node with the smallest of itself and its neighbours, edge by edge.

    With ``toward_smaller`` only smaller neighbours of a node count, else all do.
    """
    if toward_smaller:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        around = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
    least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return around.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) edges to one row per node: ``node`` and ``component``, its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours below the smallest one, then itself and its smaller neighbours. Each
    round writes a reliable checkpoint, which cuts the lineage and survives lost
    executors. A node with very many neighbours is only ever reduced to a minimum
    and joined, never gathered.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        large = _nearest(edges, toward_smaller=False).where("other > node").select(
            F.col("other").alias("a"), F.col("least").alias("b"))
        small = _nearest(large.distinct(), toward_smaller=True)
        edges = saved(small.select(F.col("other").alias("a"), F.col("least").alias("b"))
                      .unionByName(small.select(F.col("node").alias("a"), F.col("least").alias("b")))
                      .where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
