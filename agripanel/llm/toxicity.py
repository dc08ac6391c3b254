"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agripanel.llm.word_table import WordTable
from agripanel.session import cut_lineage

# Bounds of the training sample: toxic examples and unlabelled texts.
TOXIC_EXAMPLES = 4000
UNLABELLED_TEXTS = 12000
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """The CRC-32 of a word and of its first four and five letters, which inflected forms share."""
    parts = [word] + [word[:n] + "*" for n in (4, 5) if len(word) > n]
    return [zlib.crc32(p.encode()) for p in parts]


def text_features(text: str | None) -> set[int]:
    """The features of all words of a text, in lower case."""
    return {k for w in set(WORD.findall((text or "").lower())) for k in word_features(w)}


class WordModel:
    """A linear classifier over which word features a text has."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known = WordTable(self._telling)

    def _telling(self, word: str) -> tuple[int, ...]:
        return tuple(k for k in word_features(word) if k in self.weights)

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for texts more likely to be toxic."""
        words = list(set(WORD.findall((text or "").lower())))
        found = set().union(*filter(None, self.known.of(words)))
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.bias + sum(self.weights[k] for k in sorted(found))))))


def telling_words(rows: DataFrame, toxic: int, mixed: int) -> DataFrame:
    """The features (``key``) that toxic examples surely have more often than all texts.

    ``rows`` has ``_kind`` (1 for the ``toxic`` examples, 0 for the ``mixed`` texts) and ``keys``.
    Sureness is the log-likelihood ratio.  A word must beat what the luckiest of that many
    features would reach by chance; all that do are kept.
    """
    counts = cut_lineage(rows.select("_kind", F.explode("keys").alias("key")).groupBy("key")
                         .agg(F.sum("_kind").alias("a"), F.sum(1 - F.col("_kind")).alias("b")))
    term = lambda seen, texts: F.when(seen > 0, 2 * seen * F.log(seen * (toxic + mixed) / ((F.col("a") + F.col("b")) * texts))).otherwise(0.0)
    sure = term(F.col("a"), toxic) + term(F.col("b"), mixed)
    return counts.where((F.col("a") * mixed > F.col("b") * toxic) & (sure > 2 * math.log(counts.count() + 1))).select("key")


def fit_positive_unlabelled(found: pd.DataFrame, toxic: int, mixed: int, prior: float,
                            steps: int = 400, rate: float = 0.1, ridge: float = 1e-4) -> WordModel:
    """Fit by the non-negative positive-unlabelled risk.

    ``found`` has a row for each feature (``key``) of each text (``_text``), with ``_kind`` 1 for the
    ``toxic`` examples and 0 for the ``mixed`` unlabelled texts; some may have no feature.

    Unlabelled texts stand for clean ones once the share ``prior`` of toxic texts among them
    is taken off their risk.  That difference cannot truly be negative; where it falls below
    zero the fit has learnt the sample by heart, and the step goes back instead.
    """
    if not toxic or not mixed:
        return WordModel({}, float(np.log(max(prior, 1e-6) / (1 - min(prior, 0.999)))))
    found = found.sort_values(["_text", "key"])
    keys, feature = np.unique(found["key"].to_numpy("int64"), return_inverse=True)

    def texts(kind: int, n: int):
        """Scores of the texts of one kind for given weights, and the sum of their features for given slopes."""
        own = (found["_kind"] == kind).to_numpy()
        row, column = np.unique(found["_text"].to_numpy("int64")[own], return_inverse=True)[1], feature[own]
        return (lambda w: 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], n) + w[-1], -60, 60))),
                lambda s: np.append(np.bincount(column, s[row], len(keys)), s.sum()))

    (score_p, sum_p), (score_u, sum_u) = texts(1, toxic), texts(0, mixed)
    w, mean, square = (np.zeros(len(keys) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        sp, su = score_p(w), score_u(w)
        clean_risk = -np.log1p(-np.minimum(su, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-9)).mean()
        clean_slope = sum_u(su) / mixed - prior * sum_p(sp) / toxic
        toxic_slope = prior * sum_p(sp - 1) / toxic
        slope = toxic_slope + clean_slope + ridge * w if clean_risk >= 0 else -clean_slope
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return WordModel(dict(zip(keys.tolist(), w[:-1].tolist(), strict=True)), float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_examples: int = TOXIC_EXAMPLES,
                   unlabelled_texts: int = UNLABELLED_TEXTS) -> WordModel:
    """Train on a bounded random sample; labels of held-out documents are never read.

    The sample has at most ``toxic_examples`` texts marked toxic and ``unlabelled_texts`` texts
    taken without their labels.  Equal texts count as one, so that a text with many copies
    weighs no more than others.  The share of toxic texts comes from all labelled training texts.
    Without any toxic example every text gets the same low score.
    """
    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(text_features(x)) for x in texts])

    own = docs.where("doc_id is not null").where(~held_out(F.col("doc_id"))).withColumn("_text", F.xxhash64("text"))
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = cut_lineage(own.select("doc_id", "_text").join(marked, "doc_id", "left")
                        .groupBy("_text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    prior = texts.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda rows, n, kind: (rows.orderBy(F.xxhash64("_text", F.lit(kind)), "_text").limit(n)
                                  .select("doc_id", "_text", F.lit(kind).alias("_kind")))
    sample = pick(texts.where("toxic = 1"), toxic_examples, 1).unionByName(pick(texts, unlabelled_texts, 0))
    rows = cut_lineage(own.select("doc_id", "_text", "text").join(F.broadcast(sample), ["doc_id", "_text"])  # bounded by the two parameters
                       .select("_kind", "_text", keys("text").alias("keys")).dropDuplicates(["_kind", "_text"]))
    sizes = {r["_kind"]: r["count"] for r in rows.groupBy("_kind").count().collect()}
    toxic, mixed = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return fit_positive_unlabelled(pd.DataFrame(), toxic, mixed, float(prior))
    telling = telling_words(rows, toxic, mixed)
    found = rows.select("_kind", "_text", F.explode("keys").alias("key")).join(F.broadcast(telling), "key").toPandas()
    return fit_positive_unlabelled(found, toxic, mixed, float(prior))


def toxicity_score(docs: DataFrame, model: WordModel) -> Column:
    """Score of the column ``text`` from 0 to 1; null and empty texts get the model's base score."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(x) for x in texts], dtype="float64")

    return score("text")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more) of every row."""
    score = toxicity_score(docs, train_toxicity(docs, labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
