"""Every column of the corpus queries against plain Python, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from caseflow.llm import personal_data, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _stored(spark, scratch, texts, sources=None):
    """Write a documents table; returns its folder. Ids are out of order, and rows carry their doc_id."""
    ids = random.Random(1).sample(range(10 * len(texts)), len(texts))
    sources = sources or ["s"] * len(texts)
    rows = [(i, text, "en", source, 0) for i, text, source in zip(ids, texts, sources, strict=True)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return [(i, text or "", source) for i, text, _, source, _ in rows]


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _rows(frame, *names):
    return sorted(tuple(row) for row in frame.select(*names).collect())


def _luhn(digits):
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _personal(text):
    """Base spans as (start, order of the kind, kind, end)."""
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, holds) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if holds(m.group()))


def test_personal_data_spans(spark, scratch, monkeypatch):
    monkeypatch.setattr(personal_data, "_BLOCK", 3)
    rng = random.Random(2)
    parts = ["a@b.c", "x.y@", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567", " ",
             " ", "\n", "é", "😀", "@", ".", "7", "-", "+1", "call", "00000000000000"]
    docs = _stored(spark, scratch, [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)])
    expected = []
    for doc_id, text, _ in docs:
        spans = _personal(text)
        n = Counter(kind for _, _, kind, _ in spans)
        expected.append((doc_id, n["email"], n["ip"], n["card"], n["phone"],
                         _sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans))))
    found = queries.personal_data_spans(spark, scratch)
    assert _rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected)


def test_secrets(spark, scratch):
    # Every credential here is made up for the test.
    random_text = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [f'token = "{random_text}"', f"commit {random_text} merged", "password: " + "a" * 40, "AKIA" + "ABCD2345" * 2,
             "-----BEGIN RSA PRIVATE KEY-----\nabc+/=\n-----END RSA PRIVATE KEY-----", "x" * 100_000 + "1"]
    by_id = {doc_id: text for doc_id, text, _ in _stored(spark, scratch, texts)}
    found = {by_id[row.doc_id]: row.spans for row in queries.personal_data_spans(spark, scratch).collect()}
    assert [found[text] for text in texts] == ["secret:9:49", "", "", "access_key:0:20", f"private_key:0:{len(texts[4])}", ""]


def test_a_long_list_of_addresses(spark, scratch):
    text = " ".join(f"user{i}@example.com" for i in range(100_000))
    _stored(spark, scratch, [text])
    row = queries.personal_data_spans(spark, scratch).first()
    assert row.n_email == 100_000 and row.spans.endswith(f"email:{text.rindex(' ') + 1}:{len(text)}")


def test_judged_documents(spark, scratch):
    rng = random.Random(3)
    texts = [None, "", " \n\t"]
    for _ in range(150):
        words = rng.choices(["a", "the", "é#", "<b>", "word", "|"], k=rng.randint(1, 60)) + list("abcdefghij") * rng.randint(0, 3)
        texts.append("".join(word + rng.choice([" ", "\n", "\n\n", " "]) for word in words))
    expected = []
    for doc_id, text, _ in _stored(spark, scratch, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = queries.judged_documents(spark, scratch)
    assert _rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed") == sorted(expected)
    assert found.where("base_failed AND kept").count() == 0


def test_documents_without_shared_lines(spark, scratch):
    rng = random.Random(4)
    lines = ["shared line one", " Shared LINE one\t", "short", "É shared line", "é shared line", "", "  ", "x" * 10, "x" * 9]
    docs = _stored(spark, scratch, [None, ""] + ["\n".join(rng.choices(lines + [f"own line {i} {i}"], k=rng.randint(1, 8)))
                                                 for i in range(60)])

    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip("\x20\t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text, _ in docs:
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text, _ in docs:
        before = text.split("\n")
        kept = [line for line in before if len(key(line)) < 10 or doc_id == min(holders[key(line)])]
        expected.append((doc_id, len(before), len(before) - len(kept), _sha("\n".join(kept))))
    assert _rows(queries.documents_without_shared_lines(spark, scratch), "doc_id", "n_lines", "n_dropped",
                 "kept_sha256") == sorted(expected)


def test_documents_without_repeated_strings(spark, scratch):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcé ", k=n)) for n in (150, 199, 260, 500)] + ["ab" * 150]
    texts = [None, ""] + ["".join(rng.choice([rng.choice(passages), "".join(rng.choices("xyz", k=30))])
                                  for _ in range(rng.randint(1, 5))) for _ in range(40)]
    docs = _stored(spark, scratch, texts)
    starts = Counter(text.encode()[i:i + 200] for _, text, _ in docs for i in range(len(text.encode()) - 199))
    expected = []
    for doc_id, text, _ in docs:
        data = text.encode()
        gone = {i + j for i in range(len(data) - 199) if starts[data[i:i + 200]] > 1 for j in range(200)}
        kept = bytes(byte for i, byte in enumerate(data) if i not in gone)
        expected.append((doc_id, len(data), len(gone), sum(i - 1 not in gone for i in gone), _sha(kept)))
    assert _rows(queries.documents_without_repeated_strings(spark, scratch), "doc_id", "n_bytes", "n_removed", "n_spans",
                 "kept_sha256") == sorted(expected)


def _targets(sizes):
    """Words to take of each source: shares by weight, none above twice the source's size."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes), strict=False))
    left, open_sources, targets = Fraction(3 * sum(sizes.values()), 2), set(sizes), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        for source in full or open_sources:
            targets[source] = Fraction(2 * sizes[source]) if full else share * weights[source]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


@pytest.mark.parametrize("names", [["a"], ["b", "a", None, "É", "Z"]])
def test_mixed_sources(spark, scratch, names):
    rng = random.Random(6)
    sources = rng.choices(names, weights=[3 ** i for i in range(len(names))], k=500)
    docs = _stored(spark, scratch, [None] + ["w " * rng.randint(0, 30) for _ in sources[1:]], sources)
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(text.split())
    targets = _targets(sizes)
    found = queries.mixed_sources(spark, scratch).collect()
    text_of = {doc_id: (text, source) for doc_id, text, source in docs}
    taken = Counter()
    for row in found:
        text, source = text_of[row.doc_id]
        assert (row.size, row.source_size) == (len(text.split()), sizes[source])
        assert math.isclose(row.target, targets[source], rel_tol=1e-9) and row.taken <= 2 * row.size
        taken[source] += row.taken
    assert len(found) == len(docs)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)


def test_nearest_vectors(spark, scratch):
    rng = random.Random(7)
    vectors = {i: [rng.choice([-0.5, 0.1, 0.26, 0.9]) for _ in range(4)] for i in range(130)}
    vectors[5], vectors[20], vectors[41] = None, [0.1, None, 0.1, 0.1], [0.1, float("nan"), 0.1, 0.1]
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(
        f"{scratch}/embeddings.parquet")
    stored = {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/embeddings.parquet").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert _rows(queries.nearest_vectors(spark, scratch), "query_id", "rank", "vec_id", "score") == sorted(expected)
