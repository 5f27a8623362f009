"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data folder), reads whole tables and returns one row
per document (or piece, or match) with counts and digests in place of texts. The
operators themselves return texts, spans and all their measures.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.conversation_trie import conversation_trie, digests_of_ends
from caseflow.llm.fill_in_middle import fill_in_middle, restored
from caseflow.llm.frames import table
from caseflow.llm.line_dedup import drop_shared_lines
from caseflow.llm.mixing import plan_mix
from caseflow.llm.near_duplicates import near_duplicate_classes
from caseflow.llm.packing import pack
from caseflow.llm.personal_data import BASE_KINDS, find_personal_data
from caseflow.llm.quality_classifier import quality_scores
from caseflow.llm.quality_rules import judge
from caseflow.llm.substring_dedup import remove_repeated_strings
from caseflow.llm.token_files import read_token_files, write_token_files
from caseflow.llm.toxicity import fit_on_sample, score
from caseflow.llm.vector_search import nearest
from caseflow.session import work_folder


def tokenizer_file(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """A tokenizer's JSON file in a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it.

    ``base_failed`` holds for fewer than 20 words or more than 30% of words in
    repeated runs; ``kept`` also needs every other rule to pass.
    """
    judged = judge(table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens; a digest stands for the token ids."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file(), capacity=1024).drop("ids")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    plan = plan_mix(table(spark, data_dir, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after line dedup: lines before, lines dropped, digest of the rest."""
    return drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: the smallest id in it."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end of everything found; ``base_sha256`` is the digest
    of the same list for the four kinds that are counted.
    """
    found = find_personal_data(table(spark, data_dir, "documents"))
    base = [kind.name for kind in BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc.doc_id",
        *[_n_of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def _n_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_on_sample(docs, labels)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removing 200-byte strings that occur elsewhere too."""
    found = remove_repeated_strings(table(spark, data_dir, "documents"), length=200)
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                        "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def quality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_scores(table(spark, data_dir, "documents"))


def indexed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and token digest, read back from token files of the whole corpus."""
    folder = f"{work_folder(spark, 'token-files')}/corpus"
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k"), end_id=1)
    return read_token_files(spark, folder, with_ids=False)


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle(table(spark, data_dir, "documents"))
    return examples.select(
        "doc.doc_id", F.col("n_units").alias("n"), "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with what it spares and a digest of the conversations it ends."""
    nodes, ends = conversation_trie(turns, conversations)
    digests = digests_of_ends(ends).withColumnRenamed("node_conv_id", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
