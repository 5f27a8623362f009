"""Exact top-k search by integer inner product, pruned by MaxScore bounds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm.frames import saved

_SHARD_ROWS = 4096
_QUERY_ROWS = 512
_FIRST_LOOK = 256


def top_scores(queries: np.ndarray, postings: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of one shard that hold its k best scores, and the scores.

    ``wanted`` has the k of each query.
    A term is a vector component; ``postings[term]`` lists its value in every row.
    The k-th best score of a first look is the score to beat. Terms whose bounds sum
    to less than that are non-essential: no row gets in by them alone. Essential
    postings are traversed for all rows, the others are probed only for rows whose
    score can still reach the mark. Among ties at the mark the first rows win, so a
    vector that is repeated very often gives no more than k rows.
    """
    highest, lowest = postings.max(axis=1), postings.min(axis=1)
    first_look = queries @ postings[:, :_FIRST_LOOK]
    for query, scores, k in zip(queries, first_look, wanted.tolist(), strict=True):
        mark = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        bounds = np.maximum(query * highest, query * lowest)
        order = np.argsort(bounds)
        rest = np.cumsum(bounds[order])
        n_rest = int(np.searchsorted(np.maximum.accumulate(rest), mark))
        essential, others = order[n_rest:], order[:n_rest]
        partial = query[essential] @ postings[essential]
        rows = np.flatnonzero(partial + (rest[n_rest - 1] if n_rest else 0) >= mark)
        scores = partial[rows] + (query[others] @ postings[np.ix_(others, rows)] if n_rest else 0)
        if len(rows) > k:
            best = np.argsort(-scores, kind="stable")[:k]
            rows, scores = rows[best], scores[best]
        yield rows, scores


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of one matrix, short ones filled with 0."""
    offsets, values = np.asarray(vectors.offsets), np.asarray(vectors.values)
    result = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(vectors)), lengths)
    result[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], lengths)] = values[offsets[0]:offsets[-1]]
    return result


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                asked, shard = (batch.column(c)[tile].values for c in ("asked", "shard"))
                # Ties go to the smaller id, hence to the earlier row.
                shard = shard.take(pc.sort_indices(shard.field("id")))
                query_ids, ids = (np.asarray(side.field("id")) for side in (asked, shard))
                lists = [side.field("vector") for side in (asked, shard)]
                width = max(int(np.diff(np.asarray(v.offsets)).max()) for v in lists)
                left, right = (_matrix(v, width) for v in lists)
                # Sums of products below 2**24 are exact in single precision, below 2**53 in double.
                reach = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
                kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
                # Rows with the query's own id are removed later and must not take a place.
                own = np.searchsorted(ids, query_ids, "right") - np.searchsorted(ids, query_ids)
                found = list(top_scores(left.astype(kind), np.ascontiguousarray(right.T.astype(kind)), k + own))
                counts = [len(rows) for rows, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)),
                     pa.array(ids[np.concatenate([rows for rows, _ in found])]),
                     pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64))],
                    names=["query_id", "vec_id", "score"])
    return run


def _usable(vector: Column) -> Column:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return vector.isNotNull() & F.forall(vector, finite)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Components become floor(``scale`` * x). Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id. Vectors that are NULL or hold a NULL or
    non-finite component, and rows without an id, take no part; missing components
    of shorter vectors are 0. A query never meets rows with its own id,
    and equal query rows ask once.

    Rows are dealt by hash into shards and queries into blocks, each of a bounded
    size; every block visits every shard once, and the shards' best are merged.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = saved(vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_shards, n_blocks = -(-total // _SHARD_ROWS) or 1, -(-asking // _QUERY_ROWS) or 1

    def dealt(frame: DataFrame, parts: int, name: str, collect: Callable[[Column], Column] = F.collect_list) -> DataFrame:
        return frame.groupBy(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).alias(f"{name}_no")).agg(
            collect(F.struct("id", "vector")).alias(name))

    blocks = dealt(rows.where("asks"), n_blocks, "asked", F.collect_set).withColumn(
        "shard_no", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))))
    tiles = blocks.join(dealt(rows, n_shards, "shard"), "shard_no").select("asked", "shard")
    found = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score long").where("query_id != vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
