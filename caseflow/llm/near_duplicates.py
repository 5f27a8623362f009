"""Classes of near-duplicate documents by Order MinHash and banded alignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.components import connected_components
from caseflow.llm.frames import saved
from caseflow.llm.text_arrays import SubstringHash, mix, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 3 shingles a sketch, two texts at similarity 0.8 share a given sketch about
# half the time, and none of 16 in about one of 90,000 pairs.
SKETCHES = 16
CHOSEN = 3
_LAST = np.uint64(2**64 - 1)
# One bit for each of 128 hashes: texts at similarity s agree in (1 + s) / 2 of them.
SIGNATURE_BITS = 128
# Sizes of the tiles in which rows of one group are compared. Two tiles meet in a task.
SIGNATURES_PER_TILE = 4096
TEXTS_PER_TILE = 256
SHINGLES_PER_TILE = 250_000
# Text handled at once: each byte takes several 64-bit numbers, and idle workers keep some of them.
_SLICE_BYTES = 512 << 10


def _labelled_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, each with its occurrence number in its text.

    Labels make the shingles of one text distinct, so that a repeated passage
    counts as often as it occurs. Returns them in text order, and their bounds.
    """
    counts = np.maximum(np.diff(bounds) - SHINGLE_WORDS + 1, 0)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(text)) + (bounds[:-1] - (ends - counts))[text]
    shingles = SubstringHash(words).of(starts, starts + SHINGLE_WORDS)
    own = shingles ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    fresh = np.ones(len(own), bool)
    fresh[1:] = own[order][1:] != own[order][:-1]
    run = np.maximum.accumulate(np.where(fresh, np.arange(len(own)), 0))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - run
    return mix(shingles + occurrence * np.uint64(0xD6E8FEB86659FD93)), np.concatenate([[0], ends])


def _order_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text with at least :data:`CHOSEN` shingles, one hash per sketch.

    Each sketch ranks the shingles anew, takes the smallest few and hashes them in
    the order in which they stand in the text.
    """
    sizes = np.diff(bounds)
    firsts = bounds[:-1]
    result = np.empty((len(sizes), SKETCHES), np.uint64)
    for sketch in range(SKETCHES):
        salt = mix(np.array([sketch + 1], np.uint64))[0]
        ranks = (shingles ^ salt) * (salt | np.uint64(1))
        ranks ^= ranks >> np.uint64(32)
        places = np.empty((CHOSEN, len(sizes)), np.int64)
        for i in range(CHOSEN):
            smallest = np.minimum.reduceat(ranks, firsts)
            hits = np.flatnonzero(ranks == np.repeat(smallest, sizes))
            places[i] = hits[np.searchsorted(hits, firsts)]
            ranks[places[i]] = _LAST
        places.sort(axis=0)
        joined = np.full(len(sizes), salt)
        for i in range(CHOSEN):
            joined = mix(joined + shingles[places[i]])
        result[:, sketch] = joined
    return result


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per text, one bit of the smallest shingle hash under each of 128 hashes."""
    filled = np.flatnonzero(np.diff(bounds))
    bits = np.zeros((len(bounds) - 1, SIGNATURE_BITS), np.uint8)
    if len(filled):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        salts = mix(np.arange(1, SIGNATURE_BITS + 1, dtype=np.uint64)).astype(np.uint32)
        for i, salt in enumerate(salts):
            ranks = (short ^ salt) * (salt | np.uint32(1))
            ranks ^= ranks >> np.uint32(15)
            ranks *= np.uint32(0x2C1B3C6D)
            bits[filled, i] = np.minimum.reduceat(ranks, bounds[filled]) & np.uint32(1)
    return np.packbits(bits, axis=1).view(np.int64)


def _whole_text_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per text, equal for equal word sequences only (128 bits of BLAKE2b)."""
    spaces = (data == 32) | ((data >= 9) & (data <= 13))
    keep = ~spaces
    keep[1:] |= ~spaces[:-1]
    joined = np.where(spaces, np.uint8(32), data)[keep].tobytes()
    places = np.concatenate([[0], np.cumsum(keep)])[offsets].tolist()
    digests = [blake2b(joined[a:b].strip(b" "), digest_size=16).digest() for a, b in pairwise(places)]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, 128-bit hash of its word sequence, number of shingles, signature and order sketches.

    A text with fewer than seven words has no sketches: at similarity 0.8 it can
    only match an equal word sequence.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("h1", T.LongType()),
                           T.StructField("h2", T.LongType()), T.StructField("size", T.LongType()),
                           T.StructField("s1", T.LongType()), T.StructField("s2", T.LongType()),
                           T.StructField("sketches", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                starts, ends, bounds = words_of(data, offsets)
                shingles, limits = _labelled_shingles(SubstringHash(data).of(starts, ends), bounds)
                sizes = np.diff(limits)
                rich = np.flatnonzero(sizes >= CHOSEN)
                keep = np.repeat(sizes >= CHOSEN, sizes)
                sketches = (_order_sketches(shingles[keep], np.concatenate([[0], np.cumsum(sizes[rich])]))
                            if len(rich) else np.empty((0, SKETCHES), np.uint64))
                lengths = np.where(sizes >= CHOSEN, SKETCHES, 0)
                numbers = [*_whole_text_hashes(data, offsets).T, sizes, *_signatures(shingles, limits).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), *[pa.array(n.copy(), pa.int64()) for n in numbers],
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                              pa.array(sketches.view(np.int64).ravel()))],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shared shingles over all shingles, counting only those an alignment can pair.

    Texts that reach ``threshold`` leave few shingles unpaired, and no pair of an
    alignment lies further off the diagonal than that, so pairs outside the band
    are left out. Labelled shingles are distinct, so the best alignment is the
    longest increasing run of places. Returns 0.0 when the threshold is out of reach.
    """
    total = len(a) + len(b)
    needed = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    in_band = np.abs(i - j) <= total - 2 * needed + 1e-9
    i, j = i[in_band], j[in_band]
    if len(i) < needed - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    paired = len(j) if np.all(j[1:] > j[:-1]) else _longest_increasing(j.tolist())
    return paired / (total - paired)


def _longest_increasing(places: list[int]) -> int:
    from bisect import bisect_left

    ends: list[int] = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def _first_of_group(count: int, reached: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items, the first item of its group of directly or indirectly linked ones.

    ``reached(some, others)`` tells which of ``others`` have a link to any of ``some``. Items
    leave the search once they are reached, so a group of like items costs few comparisons.
    """
    first = np.arange(count)
    left = np.arange(count)
    while len(left) > 1:
        start, left = left[:1], left[1:]
        waiting = start
        while len(waiting) and len(left):
            hit = reached(waiting[:64], left)
            first[left[hit]] = start[0]
            waiting = np.concatenate([waiting[64:], left[hit]])
            left = left[~hit]
    return first


def _star_links(ids: pa.ChunkedArray, first: np.ndarray) -> pa.Table:
    """Links (a, b) from every item that is not the first of its group to the first."""
    others = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": ids.take(pa.array(others)), "b": ids.take(pa.array(first[others]))})


def _links_schema(frame: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(c, frame.schema["id"].dataType) for c in "ab"])


def _plausible_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Links within each tile of (id, size, s1, s2) rows whose sizes and signatures allow ``threshold``."""
    share = (1 + threshold) / 2
    most = int(SIGNATURE_BITS * (1 - share) + 5 * (SIGNATURE_BITS * share * (1 - share)) ** 0.5)

    def run(rows: pa.Table) -> pa.Table:
        size, s1, s2 = (rows.column(c).to_numpy() for c in ("size", "s1", "s2"))

        def reached(some: np.ndarray, others: np.ndarray) -> np.ndarray:
            a, b = some[:, None], others[None, :]
            differing = np.bitwise_count((s1[a] ^ s1[b]).view(np.uint64)) + np.bitwise_count((s2[a] ^ s2[b]).view(np.uint64))
            fits = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]) - 1e-9
            return ((differing <= most) & fits).any(axis=0)

        return _star_links(rows.column("id"), _first_of_group(len(size), reached))

    return tiles.groupBy("group", "low", "high").applyInArrow(run, _links_schema(tiles))


def _shared_counts(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of shingles that every two texts have in common, as products of 0/1 matrices."""
    count = len(bounds) - 1
    text = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(shingles)
    fresh = np.ones(len(order), bool)
    fresh[1:] = shingles[order][1:] != shingles[order][:-1]
    alone = fresh & np.append(fresh[1:], True)
    text, column = text[order][~alone], np.cumsum(fresh[~alone]) - 1
    shared = np.zeros((count, count))
    width = max(256, (4 << 20) // max(count, 1))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((count, int(column[b - 1]) - start + 1), np.float32)
        present[text[a:b], column[a:b] - start] = 1
        shared += present @ present.T
    return shared


def _verified_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Links within each tile of (id, text) rows whose alignment reaches ``threshold``."""

    def run(rows: pa.Table) -> pa.Table:
        parts = []
        for _, data, offsets in text_slices(rows.column("text").combine_chunks(), _SLICE_BYTES):
            starts, ends, bounds = words_of(data, offsets)
            shingles, limits = _labelled_shingles(SubstringHash(data).of(starts, ends), bounds)
            parts += [shingles[a:b] for a, b in pairwise(limits)]
        size = np.array([len(p) for p in parts])
        shared = _shared_counts(np.concatenate(parts), np.concatenate([[0], np.cumsum(size)]))

        def reached(some: np.ndarray, others: np.ndarray) -> np.ndarray:
            needed = threshold * (size[some][:, None] + size[others][None, :]) / (1 + threshold)
            possible = shared[np.ix_(some, others)] >= needed - 1e-9
            hit = np.zeros(len(others), bool)
            for j in np.flatnonzero(possible.any(axis=0)):
                hit[j] = any(aligned_similarity(parts[i], parts[others[j]], threshold) >= threshold - 1e-9
                             for i in some[possible[:, j]])
            return hit

        return _star_links(rows.column("id"), _first_of_group(len(size), reached))

    return tiles.groupBy("group", "low", "high").applyInArrow(run, _links_schema(tiles))


def _tile_count(rows: int, shingles: int | None = None) -> Column:
    """Tiles for a group so that one holds about ``rows`` rows and ``shingles`` shingles at most."""
    by_rows = F.ceil(F.count("*") / rows)
    return by_rows if shingles is None else F.greatest(by_rows, F.ceil(F.sum("size") / shingles))


def _dealt(members: DataFrame, all_tiles: Column, partners: Column) -> DataFrame:
    """Rows repeated for every pair of tiles (``low``, ``high``) that their ``tile`` belongs to.

    Each tile meets the first ``partners`` tiles of its group. A pair of two tiles also
    compares the rows of either, so a tile only stands alone in a group of one.
    """
    other = F.explode(F.sequence(F.lit(0).cast("long"), partners - 1))
    return members.withColumn("all_tiles", all_tiles).withColumn("other", other).where(
        "all_tiles = 1 OR tile != other").withColumn("low", F.least("tile", "other")).withColumn(
        "high", F.greatest("tile", "other")).drop("all_tiles", "tile", "other")


def _slot(tiles: Column) -> Column:
    return F.pmod(F.xxhash64("id"), tiles)


def _plausible_clusters(known: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of texts that may be alike, judged by (id, size, s1, s2, sketches).

    Every two texts that share a sketch are compared. Buckets with the same smallest id
    are one group, so that texts which share many sketches meet once and not once per sketch.
    """
    members = saved(known.select("id", F.explode("sketches").alias("bucket")))
    leads = members.groupBy("bucket").agg(F.min("id").alias("group"), F.count("*").alias("n")).where("n > 1")
    met = saved(members.join(leads, "bucket").select("group", "id").distinct())
    large = met.groupBy("group").agg(_tile_count(SIGNATURES_PER_TILE).alias("tiles")).where("tiles > 1")
    tiles = F.coalesce("tiles", F.lit(1).cast("long"))
    tiled = met.join(large, "group", "left").withColumn("tiles", tiles).withColumn("tile", _slot(F.col("tiles")))
    rows = tiled.join(known.select("id", "size", "s1", "s2"), "id")
    return saved(connected_components(_plausible_links(_dealt(rows, F.col("tiles"), F.col("tiles")), threshold)))


def _classes_within(clusters: DataFrame, known: DataFrame, source: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of texts linked by alignment, given clusters that no link leaves.

    First, texts are compared within tiles of bounded size. Where a cluster of several tiles
    is not yet one class, all texts outside its largest class then meet all others.
    """
    def links_of(tiles: DataFrame) -> DataFrame:
        return saved(_verified_links(tiles.join(source, "id"), threshold))

    members = clusters.select(F.col("component").alias("group"), F.col("node").alias("id")).join(
        known.select("id", "size"), "id")
    counts = members.groupBy("group").agg(_tile_count(TEXTS_PER_TILE, SHINGLES_PER_TILE).alias("tiles"))
    members = saved(members.join(counts, "group"))
    links = links_of(members.select("group", "id", _slot(F.col("tiles")).alias("low"), F.lit(0).alias("high")))
    classes = saved(connected_components(links))

    wide = members.where("tiles > 1").drop("tiles").join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    largest = wide.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    wide = saved(wide.join(largest.select("group", F.col("largest.component").alias("largest")), "group").select(
        "group", "id", "size", (F.col("component") != F.col("largest")).alias("outside")))
    if wide.isEmpty():
        return classes
    sides = wide.groupBy("group", "outside").agg(_tile_count(TEXTS_PER_TILE, SHINGLES_PER_TILE).alias("tiles"))
    tiles = sides.groupBy("group").agg(F.sum("tiles").alias("tiles"), F.sum(F.when(F.col("outside"), F.col("tiles"))).alias("outer"))
    # Tiles of outside texts come first and meet all tiles, the others only those of outside texts.
    tile = F.when(F.col("outside"), _slot(F.col("outer"))).otherwise(F.col("outer") + _slot(F.col("tiles") - F.col("outer")))
    partners = F.when(F.col("outside"), F.col("tiles")).otherwise(F.col("outer"))
    pairs = _dealt(wide.join(tiles, "group").withColumn("tile", tile), F.col("tiles"), partners)
    return saved(connected_components(links.unionByName(links_of(pairs.select("group", "id", "low", "high")))))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    Equal word sequences are one text from the start. Texts that share an order sketch
    are compared by size and signature, which parts those that only have a passage in
    common. What may be alike forms clusters, and inside each cluster the texts
    themselves are aligned. Classes are the connected components of the links.

    Both comparisons happen inside tasks, between tiles of bounded size, and return only
    links that join two groups. So a large group of near copies is neither gathered in
    one task nor written out as pairs, and no two texts that share a sketch are skipped.

    For independent sketches, one in 90,000 pairs of long texts exactly at the threshold
    shares none and stays untried; signatures rule out another 0.001%. Such a pair splits
    a class only where no other link joins it.

    NULL, empty and very short texts match only equal ones. A row without an id gets
    the class of an equal text, or NULL. Rows that repeat an id are one document. A very
    long text is read whole and fills a tile of its own.
    """
    prints = saved(fingerprints(docs, id_col, text_col))
    texts = saved(prints.groupBy("h1", "h2").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "s1", "s2", "sketches")]))
    known = texts.where("id IS NOT NULL").select("id", "size", "s1", "s2", "sketches")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    component = _classes_within(_plausible_clusters(known, threshold), known, source, threshold)
    classes = texts.select("h1", "h2", "id").join(component.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("h1", "h2", F.coalesce("component", "id").alias("class_id"))
    return prints.join(classes, ["h1", "h2"]).select(F.col("id").alias(id_col), "class_id")
