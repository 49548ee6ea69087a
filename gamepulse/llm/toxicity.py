"""Toxicity scores from class-conditional Kneser-Ney character models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.charmodel import Alphabet, SharedTable, count_ngrams, folded, gather, log_probabilities
from gamepulse.llm.text import SPACES, add_columns, segment_reduce, segment_sum

#: Labelled documents that the classifier learns from at most; theirs is the only bounded sample.
MAX_LABELLED = 1_000_000
#: A document with this score or more counts as toxic.
THRESHOLD = 0.3

FEATURES = T.StructType([T.StructField(f"_f{i}", T.DoubleType()) for i in range(3)])


def _features(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, alphabet: Alphabet) -> list[np.ndarray]:
    """How much likelier the toxic model finds a text: a character's mean, its most toxic word,
    and the mean of what its words exceed a clear lead by."""
    ratio = table[alphabet.codes(data, offsets)].astype(np.float32)
    space = SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    words = np.flatnonzero(begins)
    by_word = np.add.reduceat(ratio, words) if len(words) else np.zeros(0, np.float32)
    bounds = np.searchsorted(words, offsets)
    n = np.maximum(np.diff(bounds), 1)
    return [segment_sum(ratio, offsets) / np.maximum(np.diff(offsets), 1),
            segment_reduce(np.maximum, by_word, bounds, 0).astype(np.float64),
            segment_sum(np.maximum(by_word - 2, 0), bounds) / n]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-6, *[1e-1] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


class ToxicityModel:
    """A fitted model: log-likelihood ratios of n-grams and the weights that turn them into a score."""

    def __init__(self, spark: SparkSession, table: np.ndarray, alphabet: Alphabet):
        self.table, self.alphabet = SharedTable(spark, table), alphabet
        self.centre, self.scale, self.weights = np.zeros(3), np.ones(3), np.array([-3.0, 0, 0, 0])

    def features(self, docs: DataFrame, text: str) -> DataFrame:
        table, alphabet = self.table, self.alphabet
        return add_columns(docs, text, FEATURES, lambda data, at: _features(data, at, table.value, alphabet))

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """All rows and columns with a score from 0 to 1; higher means likelier toxic."""
        table, alphabet, centre, scale, w = self.table, self.alphabet, self.centre, self.scale, self.weights

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
            x = (np.column_stack(_features(data, offsets, table.value, alphabet)) - centre) / scale
            return [1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))]

        return add_columns(docs, text, T.StructType([T.StructField(score, T.DoubleType())]), compute)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from labelled documents (label 1: toxic, 0: ordinary; other labels don't count).

    Both classes get their own top-order counts and share the backoff counts, so a rare
    expression is judged by its parts. Four fifths of the labelled documents give counts; the
    rest, unseen by them, fit the weights of the score. At most `max_labelled` labels are used,
    chosen by a hash of the key, and a document labelled both ways counts as toxic. Without
    documents of both classes every score is the same low value.
    """
    spark = docs.sparkSession
    picked = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_toxic"))
              .withColumn("_order", F.xxhash64("_key")).orderBy("_order", "_key").limit(max_labelled)
              .select("_key", "_toxic", (F.pmod("_order", F.lit(5)) == 0).alias("_fits")))
    labelled = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                .join(F.broadcast(picked), "_key"))  # max_labelled rows at most
    alphabet = folded()
    ngrams, (ordinary, toxic) = gather(count_ngrams(labelled.where("not _fits"), "_text", "_toxic", alphabet), 2)
    table = np.zeros(alphabet.ngrams, np.float16)
    if ordinary.any() and toxic.any():
        width = alphabet.ngrams >> alphabet.bits
        for i, (p0, p1) in enumerate(log_probabilities(ngrams, [ordinary, toxic], alphabet)):
            table[i * width:(i + 1) * width] = p1 - p0
    model = ToxicityModel(spark, table, alphabet)
    seen = (model.features(labelled.where("_fits").select("_toxic", "_text"), "_text").drop("_text").toArrow())
    y = seen["_toxic"].to_numpy().astype(float)
    if 0 < y.sum() < len(y):
        x = np.column_stack([seen[c].to_numpy() for c in FEATURES.fieldNames()])
        model.centre, model.scale = x.mean(0), np.maximum(x.std(0), 1e-9)
        model.weights = _logistic((x - model.centre) / model.scale, y)
    return model


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning only from labels outside the held-out quarter of the ids."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return (model.score(docs.select("doc_id", "text"))
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
