"""Mix sources to target weights, dealing blocks of documents to output shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm.frames import saved, word_count

# Words in an output shard, about 1 GB of text. A small mix still has enough shards to keep a cluster busy.
SHARD_WORDS = 150_000_000
LEAST_SHARDS = 64


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Split ``share`` times the total size among sources by weight.

    No source gets more than ``most`` times its size; what it cannot take is shared
    again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
            open_sources.remove(i)
        left = max(left, 0.0)
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """Deal each source's blocks to shards: an integer matrix, shard by source.

    A tree halves the shards again and again. At each node the left half gets its
    exact share of all blocks, and a multivariate hypergeometric draw says how many
    come from each source, so every shard is a random sample of the whole mix and
    every quota is met exactly.
    """
    result = np.zeros((shards, len(quotas)), np.int64)
    stack = [(0, shards, np.asarray(quotas, np.int64))]
    while stack:
        first, last, blocks = stack.pop()
        if last - first == 1:
            result[first] = blocks
            continue
        middle = (first + last) // 2
        total = int(blocks.sum())
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(blocks, total * (middle - first) // (last - first), method="marginals")
        stack += [(first, middle, left), (middle, last, blocks - left)]
    return result


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
             shards: int | None = None, block_words: int = 1_000_000, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``doc`` (a struct) with the shards that take it.

    Adds ``size`` (words), ``source_size``, ``target`` and ``shards``, one entry for
    each time the mix takes the document, at most ``most``. Weights repeat over the
    sources in code-point order, NULL last. Unless given, the number of shards grows with
    the mix, so that one task never has to shuffle much more than :data:`SHARD_WORDS` words.

    The documents of a source are dealt by hash into blocks of about
    ``block_words`` words. The mix takes whole passes over the source, then blocks
    in hash order while they fit, then documents of the next block in hash order,
    and at last the one document that brings it closest to the target. Only one row
    per source reaches the driver; running sums go over blocks, and over the
    documents of one block a source. Everything follows from hashes, so a rerun or a
    lost executor gives the same mix. Rows that repeat an id and a size are taken
    together. Empty texts have size 0 and an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size")).withColumn(
        "place", F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}"), "size"))
    narrow = saved(rows.select("source", "size", "place"))
    totals = narrow.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    targets = source_targets([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))],
                             share, most)
    plans = []
    for number, (row, target) in enumerate(zip(totals, targets, strict=True)):
        passes = int(target // row.size) if row.size else 0
        plans.append((row.source, number, row.size, float(target), passes, float(target - passes * row.size),
                      max(1, row.size // block_words)))
    sources = spark.createDataFrame(plans, "source string, number int, source_size long, target double, "
                                           "passes int, rest double, n_blocks long")

    def in_blocks(frame: DataFrame) -> DataFrame:
        return frame.join(sources, frame.source.eqNullSafe(sources.source)).drop("source").withColumn(
            "block", F.pmod(F.xxhash64("place"), "n_blocks"))

    in_order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    blocks = saved(
        in_blocks(narrow).groupBy("number", "block", "passes", "rest").agg(F.sum("size").alias("words"))
        .withColumn("turn", F.row_number().over(in_order) - 1)
        .withColumn("given", F.count("*").over(Window.partitionBy("number")))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .withColumn("whole", F.col("before") + F.col("words") <= F.col("rest"))
        .withColumn("next", ~F.col("whole") & (F.col("before") < F.col("rest"))))
    drawn = blocks.groupBy("number").agg(
        (F.max("given") * F.max("passes") + F.sum((F.col("whole") | F.col("next")).cast("int"))).alias("n")).collect()
    quotas = [0] * len(totals)
    for row in drawn:
        quotas[row.number] = row.n
    shards = shards or max(LEAST_SHARDS, -(-int(sum(targets)) // SHARD_WORDS))
    limits = split_quotas(quotas, shards, seed).cumsum(axis=0).T.tolist()
    bounds = spark.createDataFrame(list(enumerate(limits)), "number int, limits array<long>")
    cuts = _cut_next_block(in_blocks(narrow).join(
        blocks.where("next").select("number", "block", (F.col("rest") - F.col("before")).alias("gap")),
        ["number", "block"]))
    # The n-th block that a source gives goes to the first shard whose limit lies above n.
    taken = blocks.join(bounds, "number").withColumn("dealt", F.transform(
        F.sequence(F.lit(0), F.lit(most)), lambda turn: F.size(F.filter(
            "limits", lambda limit: limit <= turn * F.col("given") + F.col("turn")))))
    taken = taken.select("number", "block", "whole", "next", "dealt")
    again = F.col("whole") | (F.col("next") & F.coalesce(
        (F.col("place") <= F.col("last")) | (F.col("place") == F.col("extra")), F.lit(False)))
    times = F.col("passes") + F.when(again, 1).otherwise(0)
    # One row a source, like ``sources`` above: small, and a hot source stays spread out.
    return (in_blocks(rows).join(taken, ["number", "block"]).join(F.broadcast(cuts), "number", "left")
            .select("doc", "size", "source_size", "target", F.slice("dealt", F.lit(1), times).alias("shards"), "place"))


def _cut_next_block(members: DataFrame) -> DataFrame:
    """Per source, the hashes that say which documents of its cut block are taken:
    all up to ``last``, and ``extra`` where that brings the sum closer to the gap."""
    places = members.groupBy("number", "gap", "place").agg(F.sum("size").alias("size"))
    upto = places.withColumn("upto", F.sum("size").over(Window.partitionBy("number").orderBy("place")))
    fits = F.col("upto") <= F.col("gap")
    left = F.col("gap") - F.max(F.when(fits, F.col("upto")).otherwise(0)).over(Window.partitionBy("number"))
    miss = F.abs(F.col("left") - F.col("size"))
    return (upto.withColumn("fits", fits).withColumn("left", left).groupBy("number").agg(
        F.max(F.when(F.col("fits"), F.col("place"))).alias("last"),
        F.min(F.when(~F.col("fits") & (miss < F.col("left")), F.struct(miss, F.col("place").alias("place")))).alias("best"))
        .select("number", "last", F.col("best.place").alias("extra")))


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`plan_mix` takes it.

    Each shard lands in one partition and is shuffled there by hash.
    """
    seed = options.get("seed", 0)
    plan = plan_mix(docs, **options).select("doc", "place", F.posexplode("shards").alias("turn", "shard"))
    order = F.xxhash64(F.lit(seed), "place", "turn")
    return plan.repartition("shard").sortWithinPartitions("shard", order).select("doc.*")
