"""Corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from caseflow.llm import mixing, near_duplicates, packing, personal_data, quality_classifier, quality_rules, toxicity, vector_search
from caseflow.llm.components import connected_components
from caseflow.llm.line_dedup import drop_shared_lines
from caseflow.llm.substring_dedup import remove_repeated_strings
from caseflow.llm.suffix_sort import sort_to_depth
from caseflow.llm.text_arrays import text_slices
from caseflow.llm.tokens import Encoder
from pyspark.sql import functions as F

# Columns named like those the operators add, to show that they do not clash.
SCHEMA = "doc_id long, text string, source string, size int, lines string, id string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def _prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _docs(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, s, 7, "x", None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def _tokenizer(name="byte_bpe_50k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def test_quality_measures(spark):
    run = _prose(8, 1)
    texts = [None, "", " \n\t", _prose(50, 2), f"{run} x {run} y {run}", "a\n\na\nb #$", "w " * 12, _prose(30_000, 3)]
    got = {r.doc_id: r for r in quality_rules.judge(_docs(spark, texts)).select("doc.doc_id", "*").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        seen = Counter(runs)
        repeated = {k for j, r in enumerate(runs) if seen[r] > 1 for k in range(j, j + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert got[0].failed_rules == ["n_words", "mean_word_chars", "stop_word_ratio"]


def test_very_long_clean_text_is_kept(spark):
    numbers = np.random.default_rng(5).integers(0, 10**6, 1_000_001)
    text = " ".join(f"the {n}" if i % 10 == 0 else str(n) for i, n in enumerate(numbers.tolist()))
    row = quality_rules.judge(_docs(spark, [text])).select("n_words", "failed_rules").first()
    assert row.n_words > 1_000_000 and row.failed_rules == []


def test_labeller_trust_is_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.7
    # Objection rates to good and to bad documents; the last labeller only guesses.
    rates = np.array([[0.02, 0.8], [0.1, 0.7], [0.05, 0.6], [0.3, 0.3]])
    votes = (rng.random((20_000, 4)) < np.where(good[:, None], rates[:, 0], rates[:, 1])).astype(float)
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    believed = quality_classifier.label_accuracies(patterns, counts)[inverse.ravel()] > 0.5
    assert (believed == good).mean() > 0.9
    assert (believed == good).mean() > ((votes.mean(axis=1) < 0.5) == good).mean()


def test_quality_scores(spark):
    rng = random.Random(31)
    stops = quality_rules.STOP_WORDS
    prose = [" ".join(rng.choice(stops if rng.random() < 0.3 else WORDS) for _ in range(rng.randint(40, 200)))
             for _ in range(240)]
    junk = [" ".join(rng.choice(["$$$", "|zzq|", "#win#", "xxqk"]) for _ in range(rng.randint(5, 60))) for _ in range(80)]
    docs = _docs(spark, [*prose, *junk, None, "", " \n", "the " * 30_000])
    docs = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None)))
    rows = quality_classifier.quality_scores(docs).collect()
    got = {r.doc_id: r.score for r in rows}
    assert len(rows) == 326 and all(0 <= r.score <= 1 for r in rows)
    ranked = sorted(range(320), key=got.get)
    assert sum(i >= 240 for i in ranked[:80]) >= 76 and sum(got[i] > 0.5 for i in range(240)) >= 230
    assert got[320] == got[321] and len({r.score for r in rows if r.doc_id == 0}) == 1
    assert quality_classifier.quality_scores(docs.limit(0)).count() == 0


def test_line_dedup(spark):
    shared = "A shared line of text"
    texts = [f"one\n{shared}\n{shared}", f" {shared.upper()}\t\nown line number two\n", None, "", "short\nshort", "short",
             "É shared line too", "é shared line too"]
    got = {r.doc_id: r for r in drop_shared_lines(_docs(spark, texts)).select("doc.doc_id", "*").collect()}
    assert got[0].kept_text == texts[0] and got[1].kept_text == "own line number two\n"
    assert (got[1].n_lines, got[1].n_dropped) == (3, 1)
    assert [got[i].kept_text for i in range(2, 8)] == ["", *texts[3:]]
    assert drop_shared_lines(_docs(spark, texts).limit(0)).count() == 0


def test_personal_data(spark):
    texts = [None, "", "é mail a.b@c.de, 10.0.0.256 10.0.0.25", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "call +1 (252) 555-8630", "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "id 123-45-6789", "a" * 50_000]
    found = personal_data.find_personal_data(_docs(spark, texts)).orderBy("doc.doc_id").collect()
    spans = [[(s.kind, texts[i][s.start:s.end]) for s in row.spans] for i, row in enumerate(found)]
    assert spans == [[], [], [("email", "a.b@c.de"), ("ip", "10.0.0.25")], [("card", "4111 1111 1111 1111")],
                     [("phone", "+1 (252) 555-8630")], [("iban", texts[5])], [("national_id", "123-45-6789")], [], []]


def test_near_duplicates(spark):
    base = _prose(200, 7).split()
    edited = [*base[:50], "changed", *base[51:120], *base[121:]]
    texts = [" ".join(base), " ".join(edited), "  ".join(base), _prose(200, 8), " ".join(base[100:] + base[:100]),
             None, "", "four words are few", "four words are few", " ".join(base[:60]) + " " + _prose(150, 9)]
    got = dict(near_duplicates.near_duplicate_classes(_docs(spark, texts)).collect())
    # The fifth text has the same shingles in another order, so no alignment pairs them.
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9}
    assert near_duplicates.near_duplicate_classes(_docs(spark, texts).limit(0)).count() == 0


def test_large_group_of_near_copies_is_one_class(spark):
    base, rng = _prose(150, 11).split(), random.Random(12)
    texts = []
    for i in range(150):
        words = list(base)
        words[rng.randrange(150)] = f"edit{i}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_classes(_docs(spark, [*texts, *(_prose(150, 100 + i) for i in range(50))]))
    sizes = Counter(r.class_id for r in got.collect())
    assert sizes[0] == 150 and len(sizes) == 51


def test_groups_around_the_threshold_lose_no_link(spark):
    rng, texts = random.Random(13), []
    for group in range(12):
        base = _prose(300, 500 + group).split()
        for i in range(25):
            words = list(base)
            for place in rng.sample(range(300), rng.randint(0, 7)):
                words[place] = f"edit{i}x{place}"
            texts.append(" ".join(words))
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(shingles[i] & shingles[j])
            if shared >= 0.8 * (len(shingles[i]) + len(shingles[j]) - shared) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert len(set(expected)) > 12
    got = dict(near_duplicates.near_duplicate_classes(_docs(spark, texts)).collect())
    assert got == dict(enumerate(expected))


def test_texts_that_share_any_one_sketch_are_compared(spark):
    n = near_duplicates.SKETCHES
    rows = [(0, 9, 0, 0, list(range(n)))] + [
        (k + 1, 9, 0, 0, [i if i == k else -n * k - i - 1 for i in range(n)]) for k in range(n)]
    known = spark.createDataFrame([*rows, (99, 9, -1, -1, list(range(n)))], "id long, size long, s1 long, s2 long, sketches array<long>")
    got = near_duplicates._plausible_clusters(known, 0.8)
    # The last one shares every sketch, but its signature is the opposite.
    assert dict(got.collect()) == dict.fromkeys(range(n + 1), 0)


def test_small_tiles_give_the_same_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_TILE", 20)
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_TILE", 8)
    test_groups_around_the_threshold_lose_no_link(spark)


def test_equal_vectors_give_no_more_than_k_rows_a_shard():
    vectors = np.ones((2000, 4))
    rows, scores = next(vector_search.top_scores(vectors[:1], vectors.T.copy(), np.array([20])))
    assert rows.tolist() == list(range(20)) and scores.tolist() == [4] * 20


def test_shards_grow_with_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 50)
    plan = mixing.plan_mix(_docs(spark, [_prose(40, 700 + i) for i in range(150)]), block_words=40)
    assert plan.select(F.max(F.array_max("shards"))).first()[0] >= mixing.LEAST_SHARDS


def test_texts_of_alternating_words_differ(spark):
    # Made-up texts whose polynomial hashes modulo 2**64 are equal for every odd base.
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    texts = [" ".join("ab"[s ^ flip] for s in signs) for flip in (0, 1)]
    hashes = near_duplicates.fingerprints(_docs(spark, [*texts, " " + texts[0] + "\n"]), "doc_id", "text").orderBy("id").collect()
    assert hashes[0]["h1"] == hashes[2]["h1"] != hashes[1]["h1"] and hashes[0]["h2"] == hashes[2]["h2"] != hashes[1]["h2"]


def test_pipeline_keeps_one_document_of_each_class_whatever_its_id(spark):
    a, b, c, d = (_prose(60, 900 + i) for i in range(4))
    rows = [(1, a), (1, a), (2, a + " more"), (None, b), (None, b + " more"), (None, c), (5, c), (6, d), (6, b[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and {(1, a), (5, c), (6, d), (6, b[::-1])} < set(kept)
    assert {(None, b), (None, b + " more")} & set(kept)


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(300, 340)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {x: find(x) for x in linked}


def test_suffix_order():
    rng = random.Random(2)
    data = "".join(rng.choice("ab") for _ in range(400)) + "ab" * 150 + "c" * 60
    data = np.frombuffer((data * 2).encode(), np.uint8)
    places = np.arange(len(data) - 64)
    order, equal = sort_to_depth(data, places, 64)
    strings = [data[p:p + 64].tobytes() for p in places[order]]
    assert strings == sorted(strings)
    assert equal.tolist() == [i > 0 and s == strings[i - 1] for i, s in enumerate(strings)]


def test_repeated_strings(spark):
    passage = _prose(80, 21)
    texts = [f"{_prose(30, 22)} {passage} {_prose(5, 23)}", f"{_prose(9, 24)} {passage}", passage[100:290],
             _prose(100, 25), "ab" * 300, None, "", _prose(60, 26), _prose(60, 26)]
    got = {r.doc_id: r for r in remove_repeated_strings(_docs(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    for i, b in enumerate(raw):
        covered = {k for j in range(len(b) - 199) if seen[b[j:j + 200]] > 1 for k in range(j, j + 200)}
        assert bytes(got[i].kept) == bytes(x for k, x in enumerate(b) if k not in covered)
        assert len(got[i].spans) == sum(k - 1 not in covered for k in covered)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_tokens_equal_the_tokenizers_library(name):
    known = tokenizers.Tokenizer.from_file(_tokenizer(name))
    rng = random.Random(3)
    parts = ["'", "s", "re", " ", "  ", "\n", "a", "É", "1", "½", "-", ",", ".", "漢", "😀", "'ve", "\x85", "\u3000", "e\u0301",
             "<|endoftext|>", "Foo"]
    texts = [None, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000))]
    # Made-up words that collide under hashes modulo a power of two.
    words = "ab", "ba"
    for _ in range(9):
        words = words[0] + words[1], words[1] + words[0]
    texts += [words[0], words[1], f"{words[0]} {words[1]}"]
    encoder = Encoder(_tokenizer(name))
    for first, data, offsets in text_slices(pa.array(texts), 5000):
        ids, bounds = encoder.encode(data, offsets)
        for i in range(len(offsets) - 1):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == known.encode(texts[first + i] or "", add_special_tokens=False).ids


def test_packing(spark):
    texts = [None, "", *(_prose(n, n) for n in (3, 10, 10, 50, 200, 900))]
    rows = packing.pack(_docs(spark, texts), _tokenizer(), capacity=64).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for slots in places.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64
    for parts in pieces.values():
        parts.sort()
        assert [p[1] for p in parts] == [sum(q[2] for q in parts[:i]) for i in range(len(parts))]
        assert all(p[2] == 64 for p in parts[1:])
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack(_docs(spark, texts).limit(0), _tokenizer()).count() == 0


def test_packed_pieces_hold_the_token_ids_of_every_copy(spark):
    texts = [None, "", _prose(10, 1), _prose(300, 2)]
    docs = _docs(spark, texts)
    rows = packing.pack(docs.unionByName(docs), _tokenizer(), capacity=64).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert all(len(r.ids) == r.length for r in rows)
    encode = Encoder(_tokenizer()).encode
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        want = [*encode(data, np.array([0, len(data)]))[0].tolist(), packing.END_OF_TEXT]
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert own[::2] == own[1::2] and [t for _, ids in own[::2] for t in ids] == want


def test_best_fit_plan_gives_every_piece_one_slot():
    counts = {700: 5, 400: 9, 300: 7, 100: 40, 1: 3}
    slots, filled = Counter(), defaultdict(list)
    for length, first, last, sequence, offset in packing.plan_best_fit(counts, 1024):
        slots[length] += last - first
        for i in range(last - first):
            filled[sequence + i].append((offset, length))
    assert slots == counts
    for parts in filled.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]


def test_mixing(spark):
    rng = random.Random(4)
    texts = [_prose(rng.randint(1, 60), i) for i in range(600)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    plan = mixing.plan_mix(_docs(spark, texts, sources), block_words=1000, shards=8)
    rows = plan.select("doc.source", "doc.doc_id", "*").collect()
    assert len(rows) == len(texts) and sum({r.source: r.target for r in rows}.values()) == pytest.approx(
        1.5 * sum(len((t or "").split()) for t in texts))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(len((texts[r.doc_id] or "").split()) * len(r.shards) for r in own)
        assert abs(taken - own[0].target) <= 30 and max(len(r.shards) for r in own) <= 2
    again = plan.select("doc.doc_id", "shards").collect()
    assert sorted(again) == sorted((r.doc_id, r.shards) for r in rows)
    assert mixing.mixed(_docs(spark, texts, sources)).columns == _docs(spark, [None]).columns
    assert mixing.mixed(_docs(spark, texts).limit(0)).count() == 0


def test_quota_tree_is_exact():
    quotas = [17, 0, 5, 400]
    dealt = mixing.split_quotas(quotas, 7, seed=3)
    assert dealt.sum(axis=0).tolist() == quotas and np.ptp(dealt.sum(axis=1)) <= 1


def test_toxicity_generalises_to_misspellings(spark):
    rng = random.Random(6)
    insults = ["blockhead", "numbskull", "dimwit"]
    texts = [_prose(rng.randint(5, 300), i) for i in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    texts = [f"{t} {rng.choice(insults)}! {_prose(20, i)}" if bad else t
             for i, (t, bad) in enumerate(zip(texts, labels, strict=True))]
    model = toxicity.fit(pa.array(texts), np.array(labels))
    tests = [_prose(400, 999), f"{_prose(400, 998)} numbskulll {_prose(100, 997)}", "BLOCKHEADS", None, "", "?!"]
    scores = [r.score for r in toxicity.score(_docs(spark, tests), model).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < min(scores[1:3]) and scores[3:] == [0, 0, 0]


def test_vector_search(spark):
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in rng.normal(0, 0.3, 6)] for _ in range(500)]
    vectors[7], vectors[9], vectors[11] = None, [float("nan")] * 6, vectors[12]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    usable = {i: np.floor(64 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (7, 9)}
    want = [(q, rank, i, score) for q in usable if q % 20 == 0 for rank, (score, i) in enumerate(
        sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in got) == sorted(want)
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_do_not_displace_neighbours(spark):
    rng = np.random.default_rng(21)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    vectors[0] = (0, [9.0 * x for x in vectors[0][1]])
    once = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    often = spark.createDataFrame(vectors + 8 * vectors[:1], once.schema)
    want, got = (sorted(vector_search.nearest(f, F.col("vec_id") == 0, k=5).collect()) for f in (once, often))
    assert len(want) == 5 and got == want
