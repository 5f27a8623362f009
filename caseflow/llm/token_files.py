"""Token ids of a corpus as flat binary files that readers map into memory.

A folder holds the corpus in shards, each a contiguous range of document ids:

- ``<shard>.ids``: the token ids of its documents end to end, little-endian unsigned
  16-bit numbers, or 32-bit ones for a vocabulary that needs them;
- ``<shard>.starts``: where each document begins in that file, counted in tokens, as
  little-endian unsigned 64-bit numbers, and last the number of tokens;
- ``<shard>.documents``: the document ids as an Arrow stream.

The Parquet table ``index`` has one row for each shard with its ``base``, the number
of tokens in all shards before it. A document's place in the corpus is its start plus
that base. Every executor must reach the folder by its URI (a mounted folder, HDFS, S3);
files in a mounted folder are mapped into memory, so a reader touches only the pages
it needs.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.text_arrays import text_slices
from caseflow.llm.tokens import encoder

_DOCUMENTS_AT_ONCE = 4096
_TOKENS_AT_ONCE = 1 << 20


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenise all texts into ``folder``, a new folder, in ascending order of their ids.

    ``end_id`` follows every document. A NULL or empty text is that id alone, a NULL id
    comes first, and rows that repeat an id stand side by side. An empty table gives an
    index without rows. Each task writes its shard under names of its own and renames
    the files when they are complete, so a task can be lost and run again.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("id_bytes", T.IntegerType()),
                           T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType()),
                           T.StructField("first_id", id_type)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path)
        kind = np.dtype("<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4")
        store, path = _store(folder)
        store.create_dir(path)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        written = documents = tokens = 0
        first_id = None
        with ExitStack() as files:
            for batch in batches:
                if not written:
                    first_id = batch.column(0).slice(0, 1)
                    ids_file, starts_file, names_file = (
                        files.enter_context(store.open_output_stream(f"{path}/{attempt}.{end}"))
                        for end in ("ids", "starts", "documents"))
                    names = files.enter_context(pa.ipc.new_stream(names_file, pa.schema([("id", batch.column(0).type)])))
                    starts_file.write(np.zeros(1, "<u8"))
                    written = 1
                names.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], names=["id"]))
                for _, data, offsets in text_slices(batch.column(1)):
                    ids, bounds = tokenizer.encode(data, offsets)
                    ids_file.write(np.insert(ids, bounds[1:], end_id).astype(kind))
                    ends = bounds[1:] + np.arange(1, len(bounds)) + tokens
                    starts_file.write(ends.astype("<u8"))
                    documents, tokens = documents + len(ends), int(ends[-1])
        if written:
            for end in ("ids", "starts", "documents"):
                store.move(f"{path}/{attempt}.{end}", f"{path}/{shard}.{end}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([kind.itemsize], pa.int32()), pa.array([documents]),
                 pa.array([tokens]), first_id], names=schema.names)

    # Ranges keep the order of ids across shards; the text only settles repeated ids.
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/shards")
    # One row for each shard, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/shards").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row for each document in the files: its id, ``start`` in the corpus, ``n_tokens``,
    ``ids_crc32`` (of its token ids as little-endian 32-bit numbers) and, if wanted, the ``ids``."""
    index = spark.read.parquet(f"{folder}/index")
    fields = [T.StructField(id_col, index.schema["first_id"].dataType),
              *[T.StructField(name, T.LongType()) for name in ("start", "n_tokens", "ids_crc32")]]
    schema = T.StructType(fields + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            def open_file(end: str, number: int = shard["shard"]) -> pa.NativeFile:
                return store.open_input_file(f"{path}/{number}.{end}")

            with open_file("ids") as ids_file, open_file("starts") as starts_file, open_file("documents") as names_file:
                ids = np.frombuffer(ids_file.read_buffer(), f"<u{shard['id_bytes']}")
                starts = np.frombuffer(starts_file.read_buffer(), "<u8").astype(np.int64)
                done = 0
                for names in pa.ipc.open_stream(names_file):
                    yield from _documents(names.column(0), ids, starts[done:done + len(names) + 1], shard["base"])
                    done += len(names)

    def _documents(names: pa.Array, ids: np.ndarray, starts: np.ndarray, base: int) -> Iterator[pa.RecordBatch]:
        first = 0
        while first < len(names):
            last = int(np.searchsorted(starts, starts[first] + _TOKENS_AT_ONCE, "right")) - 1
            last = min(max(last, first + 1), first + _DOCUMENTS_AT_ONCE, len(names))
            own = ids[starts[first]:starts[last]].astype("<u4")
            bounds = starts[first:last + 1] - starts[first]
            sums = [zlib.crc32(own[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            columns = [names.slice(first, last - first), pa.array(base + starts[first:last]), pa.array(np.diff(bounds)),
                       pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own.view("<i4"))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            first = last

    return index.repartition(max(1, index.count())).mapInArrow(read, schema)
