"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import SPACES, let, reused

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without spaces at both ends and with A-Z in lower case.

    ``lower`` is far faster than ``translate`` and does the same to pure ASCII.
    """
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Every row of ``docs`` as ``doc`` (a struct), with its text after line dedup.

    Lines are what ``\\n`` separates. A line whose key has at least ``min_chars``
    code points and occurs in at least ``min_documents`` documents stays only in
    the document with the smallest id; all its repeats within that document stay
    too. Adds ``n_lines`` (before), ``n_dropped`` and ``kept_text``.

    A NULL text is one empty line. A NULL id counts as the largest. Rows that
    repeat an id are one document: they do not make a line shared, and each keeps
    or loses lines by its own text.

    The lines are exploded once into 128-bit hashes; a document meets the numbers
    of its dropped lines, so its text is moved once. Hot lines are combined before
    the shuffle when documents are counted, and the join that finds their places
    has nothing above it that needs them in one task.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col(id_col), F.lit(2**63 - 1)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    lines = (rows.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
             .select("id", "version", "place", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "version", "place", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    lines = reused(lines)
    if min_documents == 2:
        shared = lines.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where(
            "keeper < last")
    else:
        shared = (lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2")
                  .agg(F.min("id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") >= min_documents))
    dropped = (lines.join(shared.select("h1", "h2", "keeper"), ["h1", "h2"]).where("id != keeper")
               .groupBy("id", "version").agg(F.collect_set("place").alias("places")))
    found = rows.join(dropped, ["id", "version"], "left")
    n_dropped = F.when(F.col("places").isNull(), 0).otherwise(F.size("places"))
    return found.select(
        "doc", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(
            let(F.struct(F.split("text", "\n", -1).alias("lines"), "places"), _without_places)).alias("kept_text"))


def _without_places(text: Column) -> Column:
    """Lines that stay, in their order, joined again."""
    numbers = F.sequence(F.lit(0), F.size(text.lines) - 1)
    return F.array_join(F.transform(F.array_except(numbers, text.places), lambda i: F.get(text.lines, i)), "\n")
