"""Subtree totals of a forest of any shape, by parallel tree contraction.

Every round rakes all leaves into their parents and splices out nodes with a single
child, no two of them neighbours, so that long chains shrink as fast as bushy trees
and the number of rounds grows with the logarithm of the number of nodes. The removed
nodes are then put back, last round first, and get their totals from the one child
they had left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import saved

_LIVE, _RAKED, _SPLICED = "live", "raked", "spliced"


def _bit(number: str, digit: int) -> Column:
    return F.shiftright(number, digit).bitwiseAND(1)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(``node``, ``parent``, ``depth``, values) to one row per node: ``node``, ``n_children``, and of the node
    and all its descendants ``n_leaves`` (those without children) and the sum of each value.

    ``node`` and ``parent`` are numbers, ``parent`` is NULL for a root. ``depth`` is any
    number from 0 that grows from parent to child. Values must not be NULL. However many
    children a node has, they are only added up, never gathered.
    """
    names = ["n_leaves", *values]
    own = [f"own_{i}" for i in range(len(names))]  # of the node and what was raked into it
    above = [f"above_{i}" for i in range(len(names))]  # of spliced nodes between it and its present parent
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    state = saved(nodes.join(children, "node", "left").select(
        "node", "parent", F.col("depth").cast("long").alias("depth"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias(own[0]),
        *[F.col(v).cast("long").alias(o) for v, o in zip(values, own[1:], strict=True)]))
    n_children = state.select("node", "n_children")
    depths = nodes.select(F.col("node").alias("parent"), F.col("depth").cast("long").alias("parent_depth"))
    live = state.join(depths, "parent", "left").withColumnRenamed("n_children", "left").withColumns(
        {a: F.lit(0).cast("long") for a in above})
    digits = max(1, (nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds = []
    while True:
        done = saved(_contracted(live, own, above, len(rounds) % digits))
        rounds.append(done)
        live = done.where(F.col("status") == _LIVE).drop("status", "child")
        if live.isEmpty():
            break
    totals = [done.where(F.col("status") == _RAKED).select("node", *own) for done in rounds]
    for done in reversed(rounds):
        spliced = done.where(F.col("status") == _SPLICED).select("node", "child", *own)
        if not spliced.isEmpty():
            below = reduce(DataFrame.unionByName, totals).select(
                F.col("node").alias("child"), *[F.col(o).alias(f"child_{o}") for o in own])
            totals.append(saved(spliced.join(below, "child").select(
                "node", *[(F.col(o) + F.col(f"child_{o}")).alias(o) for o in own])))
    return reduce(DataFrame.unionByName, totals).join(n_children, "node").select(
        "node", "n_children", *[F.col(o).alias(v) for o, v in zip(own, names, strict=True)])


def _contracted(live: DataFrame, own: list[str], above: list[str], digit: int) -> DataFrame:
    """One round: every row with its ``status`` after it, ``left`` being its children still there."""
    leaf = F.col("left") == 0
    pairs = list(zip(own, above, strict=True))
    below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~leaf).alias("still"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
        *[F.sum(F.when(leaf, F.col(o) + F.col(a)).otherwise(0)).alias(f"more_{o}") for o, a in pairs],
        *[F.sum(F.when(leaf, 0).otherwise(F.col(a))).alias(f"under_{o}") for o, a in pairs])
    # Only nodes whose depth has this bit, below one whose depth has not: never two neighbours.
    chosen = (F.col("still") == 1) & F.col("parent").isNotNull() & (_bit("depth", digit) == 1) & (_bit("parent_depth", digit) == 0)
    inner = live.where(~leaf).join(below, "node").withColumns(
        {o: F.col(o) + F.col(f"more_{o}") for o in own} | {"status": F.when(F.coalesce(chosen, F.lit(False)), _SPLICED).otherwise(_LIVE)})
    spliced = F.col("status") == _SPLICED
    # The only child of a spliced node hangs below its grandparent from now on.
    lifted = inner.where(spliced).select(
        F.col("child").alias("node"), F.col("parent").alias("new_parent"), F.col("parent_depth").alias("new_depth"),
        *[(F.col(o) + F.col(a)).alias(f"new_{a}") for o, a in pairs])
    # What was spliced out between a node and its only child belongs to the node's total.
    moved = inner.join(lifted, "node", "left").select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "depth",
        F.coalesce("new_depth", "parent_depth").alias("parent_depth"), F.col("still").alias("left"),
        *[(F.col(o) + F.when(spliced, F.col(f"under_{o}")).otherwise(0)).alias(o) for o in own],
        *[(F.col(a) + F.coalesce(f"new_{a}", F.lit(0))).alias(a) for a in above], "status", "child")
    return moved.unionByName(live.where(leaf).withColumns(
        {"status": F.lit(_RAKED), "child": F.lit(None).cast("long")}).select(moved.columns))
