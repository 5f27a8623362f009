"""Pack documents into as few fixed-length token sequences as possible."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from caseflow.llm.text_arrays import text_slices
from caseflow.llm.tokens import encoder
from caseflow.session import work_folder

END_OF_TEXT = 2
_ROWS_PER_GROUP = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with :data:`END_OF_TEXT` and cut what is too long.

    One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers) and the token ``ids`` themselves. Only texts over ``capacity`` tokens are
    cut; all their pieces are full but, where it must be, the first. A NULL text is
    empty and gives one piece that holds the end mark alone.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")],
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encode(data, offsets)
                ids = np.insert(ids, bounds[1:], END_OF_TEXT).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                totals = np.diff(bounds)
                counts = -(-totals // capacity)
                rows = np.repeat(np.arange(len(totals)), counts)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                short = totals - (counts - 1) * capacity
                start = np.where(piece == 0, 0, short[rows] + (piece - 1) * capacity)
                length = np.where(piece == 0, short[rows], capacity)
                at = bounds[rows] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                # The pieces follow each other without a gap, so their starts cut the ids into lists.
                lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + rows)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64()), lists],
                    names=[id_col, "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Places all pieces of one length at a time, longest first, each into the open
    sequence with the least room that still holds it. Sequences with equal room are
    handled as ranges, so the work depends on the number of lengths and not of
    pieces. Returns runs (length, first rank, last rank + 1, first sequence, offset):
    the pieces of that length with those ranks go to consecutive sequences.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: ranges (first sequence, number)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def place(sequence: int, number: int, space: int, length: int = length) -> None:
            nonlocal rank, left
            runs.append((length, rank, rank + number, sequence, capacity - space))
            rank, left = rank + number, left - number

        for space in [s for s in sorted(room) if s >= length]:
            # Best fit fills one sequence with as many equal pieces as it holds.
            each = space // length
            while left and room[space]:
                sequence, number = room[space].pop()
                full = min(number, left // each)
                for k in range(each if full else 0):
                    place(sequence, full, space - k * length)
                if full:
                    room[space - each * length].append((sequence, full))
                some = left if full < number else 0
                for k in range(some):
                    place(sequence + full, 1, space - k * length)
                if some:
                    room[space - some * length].append((sequence + full, 1))
                if number > full + bool(some):
                    room[space].append((sequence + full + bool(some), number - full - bool(some)))
        while left:
            each = capacity // length
            number, each = (left // each, each) if left >= each else (1, left)
            for k in range(each):
                place(opened, number, capacity - k * length)
            room[capacity - each * length].append((opened, number))
            opened += number
    return runs


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The pieces of all documents, token ids included, with their ``sequence_id`` and ``offset``.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver,
    where :func:`plan_best_fit` plans slots. Pieces are then numbered within their
    length, by group and place in the group so that a common length is spread over
    many tasks, and take the slot with that number. Equal rows are interchangeable:
    each still gets a slot of its own. An empty table gives an empty result.

    The pieces are stored once, with a row number. Planning and ranking read only
    their narrow columns; the token ids join their slots by row number at the end.
    """
    spark = docs.sparkSession
    folder = f"{work_folder(spark, 'packing')}/pieces"
    token_pieces(docs, tokenizer_path, capacity, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = max(1, sum(histogram.values()) // _ROWS_PER_GROUP)
    slots = spark.createDataFrame(plan_best_fit(histogram, capacity),
                                  "length long, first long, last long, sequence long, offset long")
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)))
    before = (grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n"))
              .select("length", "group", "before"))
    in_group = Window.partitionBy("length", "group").orderBy(id_col, "piece", "ids_crc32")
    ranked = (grouped.withColumn("place", F.row_number().over(in_group) - 1).join(before, ["length", "group"])
              .withColumn("rank", F.col("before") + F.col("place")))
    # The slots depend on the number of lengths alone: a few runs for each.
    placed = (ranked.join(F.broadcast(slots), (ranked.length == slots.length) & (F.col("rank") >= F.col("first"))
                          & (F.col("rank") < F.col("last")))
              .select("row", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
    # Hashing the narrow side spares a sort of the token ids.
    return pieces.join(placed.hint("shuffle_hash"), "row").select(
        id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
