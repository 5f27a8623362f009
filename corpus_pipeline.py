"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, data folder) and returns a DataFrame; :func:`run`
writes it as Parquet and hands the stored table to the next stage. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.line_dedup import drop_shared_lines
from caseflow.llm.mixing import mixed
from caseflow.llm.near_duplicates import near_duplicate_classes
from caseflow.llm.packing import pack
from caseflow.llm.quality_rules import judge
from caseflow.llm.queries import tokenizer_file
from caseflow.session import work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return judge(docs).where(F.size("failed_rules") == 0).select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document already has."""
    deduped = drop_shared_lines(docs).select("doc.*", F.col("kept_text"))
    return deduped.select([
        F.col("kept_text").alias(c) if c == "text" else
        F.char_length("kept_text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id.

    Ids can be missing or repeated, so 128 bits of a SHA-256 of id and text tell documents
    apart; a shorter hash would drop different documents of a very large table.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("doc_id", "text")), 256))
    keyed = docs.withColumn("row_key", F.substring(digest, 1, 16))
    ids = keyed.select("row_key", "doc_id").distinct()
    classes = near_duplicate_classes(keyed, id_col="row_key").distinct()
    first = classes.join(ids, "row_key").groupBy("class_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    # Equal rows have one key and lie together after the join.
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in full training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
