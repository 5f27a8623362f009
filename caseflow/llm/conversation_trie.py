"""The trie of conversation beginnings: what conversations share, turn by turn.

Conversations with the same first turns need a model to read those turns only once.
Each distinct beginning is a node, counted with everything below it, so the table
says where keeping a beginning in the model's cache pays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.frames import saved
from caseflow.llm.tree_totals import subtree_totals

_TURNS_PER_BLOCK = 1000
_IDS_PER_CHUNK = 10_000
_SUMS = [f"sum_{i}" for i in range(4)]


def _running(rows: DataFrame, order: str, values: list[str]) -> DataFrame:
    """``rows`` with each value replaced by its running total over the conversation.

    Totals run within blocks of turns, and the blocks' totals are added up apart, so
    even one endless conversation is spread over many tasks.
    """
    within = Window.partitionBy("conv_id", "block").orderBy(order, "content").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"earlier_{v}") for v in values])
    return rows.withColumns({v: F.sum(v).over(within) for v in values}).join(blocks, ["conv_id", "block"]).withColumns(
        {v: F.col(v) + F.col(f"earlier_{v}") for v in values}).drop(*[f"earlier_{v}" for v in values])


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth`` (the number of turns up to it), ``n_bytes`` of its text, and
    128-bit digests of the turns up to it (``high``, ``low``) and of those before (``parent_high``, ``parent_low``).

    A digest adds up hashes of (depth, role, text), so it is a running total too.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = saved(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / _TURNS_PER_BLOCK), F.lit(-(1 << 60))).alias("block"),
        F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("depth")))
    placed = _running(rows, "turn", ["depth"]).drop("turn")
    # Halves of 32 bits, whose sums stay exact over two billion turns.
    hashes = [F.xxhash64(F.lit(i), "depth", "content") for i in range(2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    hashed = saved(placed.select("*", *[h.alias(s) for h, s in zip(halves, _SUMS, strict=True)],
                                 *[h.alias(f"own_{s}") for h, s in zip(halves, _SUMS, strict=True)]))
    a, b, c, d = map(F.col, _SUMS)
    own_a, own_b, own_c, own_d = (F.col(f"own_{s}") for s in _SUMS)
    return _running(hashed, "depth", _SUMS).select(
        "conv_id", "depth", "n_bytes", F.shiftleft(a, 32).bitwiseXOR(b).alias("high"), F.shiftleft(c, 32).bitwiseXOR(d).alias("low"),
        F.shiftleft(a - own_a, 32).bitwiseXOR(b - own_b).alias("parent_high"),
        F.shiftleft(c - own_c, 32).bitwiseXOR(d - own_d).alias("parent_low"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id`` (a number), ``turn`` (a number; NULL comes first), ``role``
    and ``text``, NULL meaning empty. Repeated rows are turns of their own, and turns of
    one number follow each other in an order set by their content. Rows without a
    ``conv_id`` are left out. ``conversations`` may list more ids in ``conv_id``, those of
    conversations without turns. Without any conversation both results are empty.

    A node is known by the smallest ``conv_id`` among its conversations and its ``depth``,
    the number of turns it stands for, so turn ``depth`` of that conversation is its last
    turn. The root has depth 0. Other columns: ``parent_conv_id``; ``n_convs`` that begin
    so; ``n_children``; ``n_leaves`` without children among it and the nodes below; and
    ``saved_tokens``, what keeping these beginnings spares, in bytes of text read again.

    The second result has ``conv_id`` with ``node_conv_id`` and ``depth`` of its last node.
    """
    beginnings = saved(_beginnings(turns))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("high"), zero.alias("low"), "n_convs", "conv_id", zero.alias("n_bytes"),
        F.lit(None).cast("long").alias("parent_high"), F.lit(None).cast("long").alias("parent_low"))
    nodes = saved(beginnings.groupBy("depth", "high", "low").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.max(c).alias(c) for c in ("n_bytes", "parent_high", "parent_low")]).unionByName(root).withColumn(
            "node", F.monotonically_increasing_id()))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = saved(nodes.join(parents, ["depth", "parent_high", "parent_low"], "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")))
    totals = subtree_totals(tree, ["saved_tokens"])
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "high", "low")).alias("last"))
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.{c}", zero).alias(c) for c in ("depth", "high", "low")]).join(
            nodes.select("depth", "high", "low", F.col("conv_id").alias("node_conv_id")), ["depth", "high", "low"])
    return (tree.drop("saved_tokens", "parent").join(totals, "node").drop("node"),
            ends.select("conv_id", "node_conv_id", "depth"))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """(``node_conv_id``, ``depth``, ``ends_sha256``): the digest of the comma-joined, ascending ids that end at a node.

    Distinct ids are joined in chunks of a bounded size, and a digest takes its chunks
    one after the other, so no list of ids is ever held whole.
    """
    chunks = ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / _IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    schema = T.StructType([chunks.schema["node_conv_id"], chunks.schema["depth"], T.StructField("ends_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        digests = ((*node, _joined_digest(ids for *_, ids in own)) for node, own in groupby(rows, key=lambda row: row[:2]))
        while some := list(islice(digests, _IDS_PER_CHUNK)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some, strict=True)], names=schema.names)

    by_node = chunks.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "chunk")
    return by_node.select("node_conv_id", "depth", "ids").mapInArrow(digest, schema)


def _joined_digest(parts: Iterator[str]) -> str:
    running = hashlib.sha256(next(parts).encode())
    for part in parts:
        running.update(f",{part}".encode())
    return running.hexdigest()
