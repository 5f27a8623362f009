"""Remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would hold every byte position. Here each string
of the given length is found through an anchor: the 32 bytes inside it with the
smallest hash. Equal strings have equal anchors at equal distance, and neighbouring
strings mostly share one, so a corpus has one anchor for about 85 bytes. Only the
surroundings of anchors that occur more than once are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import saved
from caseflow.llm.suffix_sort import sort_to_depth
from caseflow.llm.text_arrays import SubstringHash, text_slices

LENGTH = 200
_ANCHOR = 32
_PLACE_BITS = np.uint64(28)
# An anchor with more different surroundings than this is sorted in several tasks.
_CROWDED = 1000
_CHUNK = 16
_SORT_BYTES = 8 << 20


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor place, first and last string start, hashes of anchor and surroundings).

    Strings that start from ``first`` to ``last`` all have this anchor.
    """
    size = len(data)
    none = np.empty(0, np.int64)
    if size < length:
        return none, none, none, none, none, none
    hashes = SubstringHash(data)
    starts = np.arange(size - _ANCHOR + 1)
    ranks = hashes.of(starts, starts + _ANCHOR)
    least = ((ranks >> _PLACE_BITS) << _PLACE_BITS) | starts.astype(np.uint64)
    window, width = length - _ANCHOR + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    own = anchor[inside]
    firsts = np.flatnonzero(np.diff(own, prepend=-1))
    lasts = np.append(firsts[1:], len(own)) - 1
    if not len(own):
        return none, none, none, none, none, none
    first, last, place = inside[firsts], inside[lasts], own[firsts]
    return text[first], place, first, last, ranks[place].view(np.int64), hashes.of(first, last + length).view(np.int64)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                text, place, first, last, key, around = _anchors(data, offsets, length)
                own = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(key), pa.array(around),
                     *[pa.array(v - offsets[text], pa.int32()) for v in (place, first, last)]],
                    names=["id", "version", "key", "around", "place", "first", "last"])
    return run


def _cut(length: int):
    """Documents with their doubtful anchors to the bytes around each.

    Rows with equal ``shard`` hold all strings that can be equal. For a crowded
    anchor, strings are dealt by the bytes that strings at about the same distance
    from it have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py().encode()
                who = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                for a in batch.column(3)[i].as_py():
                    if a["n"] <= _CROWDED:
                        rows.append((*who, a["key"], a["first"], text[a["first"]:a["last"] + length]))
                        continue
                    for far in range((a["place"] - a["last"]) // _CHUNK, (a["place"] - a["first"]) // _CHUNK + 1):
                        first = max(a["first"], a["place"] - _CHUNK * far - _CHUNK + 1)
                        last = min(a["last"], a["place"] - _CHUNK * far)
                        common = text[a["place"] - _CHUNK * far:a["place"] - _CHUNK * (far + 1) + 1 + length]
                        shard = int.from_bytes(hashlib.blake2b(common, digest_size=8).digest(), "big", signed=True)
                        rows.append((*who, shard, first, text[first:last + length]))
            if rows:
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["id", "version", "shard", "first", "bytes"])
    return run


def _sort(length: int):
    """Surroundings, sorted by shard, to runs of string starts that occur twice."""
    def repeats(table: pa.Table) -> pa.RecordBatch:
        pieces = table.column("bytes").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        counts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        order, equal = sort_to_depth(data, offsets[row] + step, length)
        twice = np.zeros(len(row), bool)
        twice[order[equal | np.append(equal[1:], False)]] = True
        found = np.flatnonzero(twice)
        fresh = np.ones(len(found), bool)
        fresh[1:] = (np.diff(found) > 1) | (np.diff(row[found]) > 0)
        begins = np.flatnonzero(fresh)
        ends = np.append(begins[1:], len(found)) - 1
        own = row[found[begins]]
        first = np.asarray(table.column("first"))[own] if len(own) else np.empty(0, np.int32)
        who = table.select(["id", "version"]).take(pa.array(own)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*[pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], pa.int64()) for c in who.columns],
             pa.array(first + step[found[begins]], pa.int32()),
             pa.array(first + step[found[ends]], pa.int32())], names=["id", "version", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            shards = np.asarray(batch.column(2))
            if size > _SORT_BYTES:  # only whole shards are sorted
                cut = int(np.searchsorted(shards, shards[0], "right")) if shards[0] == waiting[-1].column(2)[-1].as_py() else 0
                if cut < len(shards):
                    yield repeats(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                    waiting, size, batch = [], 0, batch.slice(cut)
            waiting.append(batch)
            size += batch.nbytes
        if waiting:
            yield repeats(pa.Table.from_batches(waiting))
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for i in range(batch.num_rows):
                text = (batch.column(1)[i].as_py() or "").encode()
                runs = batch.column(2)[i].values
                if runs is None or not len(runs):
                    parts = []
                else:
                    first, last = (np.asarray(runs.field(n)).astype(np.int64) for n in ("first", "last"))
                    order = np.argsort(first)
                    first, end = first[order], np.maximum.accumulate(last[order] + length)
                    fresh = np.append(True, first[1:] > end[:-1])
                    parts = list(zip(first[fresh].tolist(), end[np.append(fresh[1:], True)].tolist(), strict=True))
                edges = [0, *[e for part in parts for e in part], len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed.append(len(text) - len(rest))
                spans.append([{"start": a, "end": b} for a, b in parts])
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["id", "n_removed", "spans", "kept"])
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that starts twice or more.

    One row per row of ``docs``: its id, ``n_removed`` bytes, the removed ``spans`` (start
    and end in UTF-8 bytes) and the ``kept`` bytes, which may end inside a character.
    All strings are judged on the input, those of the same document included, and
    none crosses documents. A NULL text is empty. Equal rows are copies of each
    other, so all their long strings go. ``length`` must be at least 48.

    Anchors with equal surroundings settle most repeats by hash alone. Where the
    surroundings differ, at the edges of a repeated passage, one copy of each is
    sorted by :func:`sort_to_depth`. Texts are shuffled twice, to meet the anchors to
    cut out and to meet the final spans; nothing reaches the driver.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
                       F.xxhash64(text_col).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    anchors = rows.where(F.octet_length("text") >= length).mapInArrow(
        _find_anchors(length),
        "id long, version long, key long, around long, place int, first int, last int")
    common = anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    common = saved(anchors.join(common, "key", "left_semi"))
    kinds = common.groupBy("key", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "version", "place", "first", "last")).alias("one"))
    several = kinds.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    doubtful = kinds.join(several, "key").select("one.*", "key", "n").groupBy("id", "version").agg(
        F.collect_list(F.struct("key", "n", "place", "first", "last")).alias("anchors"))
    cut = rows.join(doubtful, ["id", "version"]).mapInArrow(
        _cut(length), "id long, version long, shard long, first int, bytes binary")
    sorted_out = cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _sort(length), "id long, version long, first int, last int")
    equal = common.join(kinds.where("copies > 1").select("key", "around"), ["key", "around"], "left_semi").select(
        "id", "version", "first", "last")
    runs = equal.unionByName(sorted_out).groupBy("id", "version").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    no_runs: Column = F.array().cast("array<struct<first:int,last:int>>")
    found = rows.join(runs, ["id", "version"], "left").select("id", "text", F.coalesce("runs", no_runs).alias("runs"))
    result = found.mapInArrow(
        _remove(length), "id long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
    return result.withColumn("id", F.when(F.col("id") != -(2**63), F.col("id"))).withColumnRenamed("id", id_col)
