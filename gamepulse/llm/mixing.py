"""Mixing documents to target weights of domains that each belongs to in part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.charmodel import Alphabet, SharedTable, count_ngrams, folded, gather, log_probabilities
from gamepulse.llm.text import SPACES, add_columns, segment_sum

#: Labelled documents that the classifier learns from at most.
MAX_LABELLED = 200_000
#: How far a text's mean log-likelihood by character decides its domain; lower values give softer memberships.
SHARPNESS = 40.0
#: The fit ends when a step changes the expected domain totals by less than this share of all tokens.
SETTLED = 1e-6

ADDED = T.StructType([T.StructField("tokens", T.LongType()), T.StructField("membership", T.ArrayType(T.DoubleType()))])


class DomainModel:
    """Kneser-Ney character models of the domains, which share their backoff counts."""

    def __init__(self, spark: SparkSession, domains: list[str], tables: np.ndarray, alphabet: Alphabet):
        self.domains, self.tables, self.alphabet = domains, SharedTable(spark, tables), alphabet

    def posteriors(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """All rows and columns with `tokens` (words) and `membership`, a posterior for each domain."""
        tables, alphabet = self.tables, self.alphabet

        def compute(data: np.ndarray, offsets: np.ndarray) -> list:
            codes = alphabet.codes(data, offsets)
            begins = ~SPACES[data]
            begins[1:] &= SPACES[data[:-1]]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = ~SPACES[data[offsets[:-1][offsets[:-1] < len(data)]]]
            mean = np.column_stack([segment_sum(t[codes], offsets) for t in tables.value]) / np.maximum(np.diff(offsets), 1)[:, None]
            share = np.exp(SHARPNESS * (mean - mean.max(1, keepdims=True)))
            share /= share.sum(1, keepdims=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, share.size + 1, share.shape[1], dtype=np.int32)), pa.array(share.ravel()))
            return [segment_sum(begins, offsets).astype(np.int64), lists]

        return add_columns(docs, text, ADDED, compute)


def fit_domains(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "domain",
                max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Learn domains from a table of keys and their `domain`; at most `max_labelled` rows, by a hash of the key."""
    picked = (labelled.where(F.col(domain).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.min(domain).alias("_domain")).orderBy(F.xxhash64("_key"), "_key").limit(max_labelled).checkpoint())
    domains = sorted(r[0] for r in picked.select("_domain").distinct().collect())
    number = F.array_position(F.lit(domains), F.col("_domain")) - 1 if domains else F.lit(0)
    known = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
             .join(F.broadcast(picked), "_key").withColumn("_domain", number))  # max_labelled rows at most
    alphabet = folded(3)
    ngrams, counts = gather(count_ngrams(known, "_text", "_domain", alphabet), max(1, len(domains)))
    tables = np.concatenate(list(log_probabilities(ngrams, counts, alphabet)), axis=1)
    return DomainModel(docs.sparkSession, domains or ["all"], tables, alphabet)


def fit_rates(memberships: DataFrame, targets: np.ndarray, lowest: float = 0.0) -> np.ndarray:
    """Steps of a projected gradient that fits document rates to the domains' target tokens.

    `memberships` has `tokens` and `membership`. Minimises the squared distance between expected
    domain totals, sum(rate * tokens * membership), and `targets` over rates of at least `lowest`,
    from rates of 1 on. Each domain's distance counts relative to the tokens it has at hand, so
    that small domains settle as fast as large ones. Returns a row for each step: `rates` replays them for any document, so no
    rate has to be stored, and each step costs one sum over the table.
    """
    k = len(targets)
    member, n = F.col("membership"), F.col("tokens").cast("double")
    square = memberships.agg(*(F.sum(n * member[i] * member[j]) for i in range(k) for j in range(k))).first()
    square = np.array([x or 0.0 for x in square]).reshape(k, k)
    held = np.maximum(square.sum(1), 1.0)
    curvature = np.linalg.eigvalsh(square / np.sqrt(np.outer(held, held))).max()
    steps, before = np.zeros((0, k)), None
    while curvature > 0:
        rate = _rate(steps, lowest)
        total = np.array([x or 0.0 for x in memberships.agg(*(F.sum(rate * n * member[i]) for i in range(k))).first()])
        if before is not None and np.abs(total - before).sum() <= SETTLED * targets.sum():
            break
        steps, before = np.vstack([steps, (total - targets) / held / curvature]), total
    return steps


def _rate(steps: np.ndarray, lowest: float):
    """The rate of a document after these steps, from its memberships."""
    def move(rate, step):
        return F.greatest(F.lit(float(lowest)), rate - F.aggregate(F.zip_with("membership", step, lambda p, s: p * s), F.lit(0.0), lambda x, y: x + y))
    return F.aggregate(F.array(*(F.array(*map(F.lit, map(float, s))) for s in steps)), F.lit(1.0), move) if len(steps) else F.lit(1.0)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], key: str = "doc_id", text: str = "text", lowest: float = 0.0) -> DataFrame:
    """All rows and columns with `tokens`, `membership` (by domain, in alphabetical order) and `rate`.

    `rate` tells how often a document should be taken so that the expected tokens of the domains
    stand in the ratio of `weights`. The total is the least that needs no domain to shrink.
    Domains without a weight have 0; weights of domains that have no text are left out.
    """
    model = fit_domains(docs, labelled, key, text)
    scored = model.posteriors(docs.drop("rate"), text)
    compact = scored.select("tokens", "membership").checkpoint()
    held = compact.agg(*(F.sum(F.col("tokens") * F.col("membership")[i]) for i in range(len(model.domains)))).first()
    held = np.array([x or 0.0 for x in held])
    share = np.array([weights.get(d, 0.0) for d in model.domains]) * (held > 0)
    if not share.sum():
        return scored.withColumn("rate", F.lit(1.0))
    share /= share.sum()
    targets = share * (held[share > 0] / share[share > 0]).max()
    return scored.withColumn("rate", _rate(fit_rates(compact, targets, lowest), lowest))


def take_at_rates(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeat each row by its rate; a hash of the key decides about the fraction. Drops the added columns."""
    chance = F.pmod(F.xxhash64(key, F.lit("rate")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    return (mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .drop("_copy", "rate", "tokens", "membership"))


#: Share of the tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.18, "fr": 0.16, "es": 0.11}


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the documents' languages to LANGUAGE_WEIGHTS; labelled documents teach the languages."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    labelled = docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "semi")
    return mix(docs.select("doc_id", "text"), labelled, LANGUAGE_WEIGHTS).drop("text")
