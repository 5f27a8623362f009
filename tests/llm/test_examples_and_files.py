"""Fill-in-the-middle examples and token files, against plain Python on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import tokenizers

from caseflow.llm.fill_in_middle import fill_in_middle, restored
from caseflow.llm.token_files import read_token_files, write_token_files
from caseflow.llm.wavelet import WaveletMatrix
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, form string, shard int, start long"
RNG = random.Random(8)


def _texts(n):
    parts = ["word", "É", " ", "\n", "漢", "x", "7", "😀", "<P", "S>", "<", "M>"]
    return ["".join(RNG.choice(parts) for _ in range(RNG.randint(1, 40))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 3, 4) for i, t in enumerate(texts)], SCHEMA)


def test_ranks():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, digits=3)
    for symbol in range(8):
        want = np.concatenate([[0], np.cumsum(symbols == symbol)])
        assert np.array_equal(matrix.rank(symbol, np.arange(1001)), want)
    assert WaveletMatrix(symbols[:0], digits=3).rank(1, np.zeros(2, np.int64)).tolist() == [0, 0]


def test_fill_in_middle_equals_a_plain_version(spark):
    texts = [None, "", "a <M> b", "one", *_texts(600), "word " * 200_000]
    docs = _docs(spark, texts)
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None)))
    rows = fill_in_middle(docs).select("*", restored(F.col("output"), F.col("form")).alias("again"), "doc.doc_id").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[3 if r.doc_id is None else r.doc_id] or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        parts = ["".join(u) for u in (units[:a], units[a:b], units[b:])]
        assert (r.n_units, r.again) == (len(units), text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix) == ("plain", text, None)
        else:
            assert [r.prefix, r.middle, r.suffix] == parts
            assert (r.form, r.output) == (("spm", "<S>{2}<P>{0}<M>{1}".format(*parts)) if h[3] % 100 < 20 else
                                          ("psm", "<P>{0}<S>{2}<M>{1}".format(*parts)))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_token_files_give_back_every_document(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", *_texts(300), "word " * 100_000]
    docs = _docs(spark, texts)
    docs = docs.union(docs.where("doc_id = 9")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None)))
    write_token_files(docs, f"{scratch}/corpus", path, end_id=1)
    rows = sorted(read_token_files(spark, f"{scratch}/corpus").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(texts)), 9])]
    start = 0
    for r in rows:
        ids = [*known.encode(texts[5 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    on_disk = sum(os.path.getsize(f"{scratch}/corpus/{f}") for f in os.listdir(f"{scratch}/corpus") if f.endswith(".ids"))
    assert on_disk == 2 * start


def test_token_files_of_an_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_docs(spark, [None]).limit(0), f"{scratch}/corpus", path, end_id=1)
    assert read_token_files(spark, f"{scratch}/corpus").count() == 0
