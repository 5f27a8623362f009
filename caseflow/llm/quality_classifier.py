"""A quality score learned without labels from overlapping heuristics."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import saved
from caseflow.llm.quality_rules import RULES, judge

FEATURES = 1 << 14


def label_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern means a good document.

    Expectation-maximisation over patterns (1: the labeller objects) with their
    counts: the posteriors give each labeller's rate of objections to good and to bad
    documents, and these rates give new posteriors. It starts from the majority.
    """
    good = np.clip(1 - 2 * votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = []
        for share in (good, 1 - good):
            weight = share * counts
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            sides.append(np.log((weight.sum() + 1) / (counts.sum() + 2))
                         + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return good


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = 20_000) -> DataFrame:
    """(id, ``score``) for every row: the probability that the document is good.

    Each quality rule is a labeller that votes on every document. The counts of the
    vote patterns, at most two to the number of rules, reach the driver, which
    estimates how far each labeller can be trusted. The resulting labels of at most
    ``max_rows`` documents, chosen by hash of the id, train a linear scorer over
    hashed word endings, so that it judges the wording and not the rules' own counts.

    A NULL text is empty; texts without words all get the same score. Repeated rows
    are scored alike, a row without an id is scored but never trains, and an empty
    table gives no rows.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+")
    endings = F.transform(words, lambda word: F.right(word, F.lit(3))).alias("endings")
    votes = [F.array_contains("failed_rules", rule.metric).cast("int") for rule in RULES]
    voted = saved(judge(docs, text_col).select(F.col(f"doc.{id_col}").alias(id_col), F.array(*votes).alias("votes")))
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return voted.select(id_col, F.lit(0.0).alias("score"))
    good = label_accuracies(np.array([p.votes for p in patterns], float), np.array([p["count"] for p in patterns], float))
    labels = docs.sparkSession.createDataFrame(
        [(p.votes, float(g)) for p, g in zip(patterns, good, strict=True)], "votes array<int>, good double")
    # At most ``max_rows`` narrow rows, so the texts they choose are not shuffled.
    chosen = (voted.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col, "votes").limit(max_rows)
              .join(F.broadcast(labels), "votes").groupBy(id_col).agg(F.avg("good").alias("good")))
    counter = HashingTF(numFeatures=FEATURES, inputCol="endings", outputCol="counts")
    scaler = Normalizer(inputCol="counts", outputCol="features")
    texts = docs.select(F.col(id_col), endings)
    sample = saved(scaler.transform(counter.transform(texts.join(F.broadcast(chosen), id_col))).select("features", "good"))
    if sample.isEmpty():
        return docs.select(id_col, F.lit(float(good.mean())).alias("score"))
    # An uncertain label counts as both, each with its probability.
    train = sample.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("l")).select("features", "l.*")
    model = LogisticRegression(weightCol="weight", maxIter=20, regParam=1e-4).fit(train)
    return model.transform(scaler.transform(counter.transform(texts))).select(
        id_col, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
