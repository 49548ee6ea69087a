"""Quality filter: perplexity under a Kneser-Ney model of trusted text, judged by language.

More text has more n-grams, so the counts of the longest ones stay in Spark, and documents meet
them in a join. What is broadcast has a fixed size: the estimates of shorter n-grams, and the
most frequent long ones, which leave the join few rows and no hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.charmodel import SharedTable, cased, count_ngrams, discounts_of, gather, log_probabilities
from gamepulse.llm.text import add_columns, segment_sum
from gamepulse.session import new_work_dir

#: The share of a language's trusted documents that stays below its threshold.
QUANTILE = 0.995
#: The highest of a few perplexities lies below those of many clean documents. So a threshold from n documents
#: is raised by so many standard deviations, divided by n - 1: about as far as the t distribution asks for.
ALLOWANCE = 20

#: The model's n-grams, and those that it backs off to.
LONG, SHORT = cased(5), cased(4)
#: Bits of a slot's number. A slot of the broadcast table has room for one long n-gram.
SLOT_BITS = 21
SCATTER = 0x2545F491

ADDED = T.StructType([T.StructField("_log", T.DoubleType()), T.StructField("_asked", T.ArrayType(
    T.StructType([T.StructField("ngram", T.IntegerType()), T.StructField("times", T.LongType())])))])


class QualityModel:
    """What each n-gram adds to a text's log-likelihood, and the highest perplexity accepted by language.

    `table` has the backed-off estimate of every short n-gram and the weight that every context
    gives it. `gains` (ngram, gain, n) tells by how much each long n-gram of trusted text exceeds that.
    """

    def __init__(self, spark: SparkSession, table: np.ndarray, gains: DataFrame):
        self.table, self.gains = SharedTable(spark, table), gains
        self.thresholds: DataFrame | None = None
        slot = F.shiftright(F.col("ngram").cast("long") * SCATTER % LONG.ngrams, LONG.bits * LONG.order - SLOT_BITS)
        best = (gains.groupBy(slot.cast("int").alias("slot"))
                .agg(F.max(F.struct("n", "ngram", "gain")).alias("best"), (F.count("*") > 1).alias("crowded"))
                .select("slot", "best.ngram", "best.gain", "crowded").toArrow())  # a row for each slot at most
        held = np.zeros(1 << SLOT_BITS, [("ngram", np.int32), ("gain", np.float32), ("crowded", bool)])
        held["ngram"] = -1
        for name in held.dtype.names:
            held[name][best["slot"].to_numpy()] = best[name].to_numpy()
        self.frequent = spark.sparkContext.broadcast(held)

    def _likelihood(self, docs: DataFrame, text: str) -> DataFrame:
        """All rows and columns with `_log`, the log-likelihood so far, and `_asked`, n-grams for the join.

        Only n-grams whose slot is crowded have to ask; in the other slots none but the one held is known.
        """
        table, frequent, shift = self.table, self.frequent, LONG.bits * LONG.order - SLOT_BITS

        def compute(data: np.ndarray, offsets: np.ndarray) -> list:
            codes, held, (short, weight) = LONG.codes(data, offsets), frequent.value, table.value
            slot = (codes.astype(np.uint32) * np.uint32(SCATTER) & np.uint32(LONG.ngrams - 1)) >> np.uint32(shift)
            hit = held["ngram"][slot] == codes
            log = short[codes & SHORT.ngrams - 1].astype(np.float32) + weight[codes >> LONG.bits] + hit * held["gain"][slot]
            at = np.flatnonzero(~hit & held["crowded"][slot])
            owner = np.searchsorted(offsets, at, "right") - 1
            asked, times = np.unique(owner << 32 | codes[at], return_counts=True)
            bounds = np.searchsorted(asked >> 32, np.arange(len(offsets)))
            pairs = pa.StructArray.from_arrays([pa.array((asked & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int64))], ["ngram", "times"])
            return [segment_sum(log, offsets), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pairs)]

        return add_columns(docs, text, ADDED, compute)

    def perplexity(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """All rows and columns with `perplexity`, by character; 1 for an empty or null text.

        Equal texts ask once. The answers are written first, so that the planner knows their size
        when it joins them to the documents.
        """
        spark, node = docs.sparkSession, F.xxhash64(text)
        asked = (self._likelihood(docs.select(text), text).where(F.size("_asked") > 0).groupBy(node.alias("_node"))
                 .agg(F.first("_asked").alias("_asked")).select("_node", F.inline("_asked")))
        folder = new_work_dir(spark, "quality")
        (asked.join(self.gains.select("ngram", "gain"), "ngram").groupBy("_node")
         .agg(F.sum(F.col("gain") * F.col("times")).alias("_more")).write.parquet(folder))
        length = F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1))
        return (self._likelihood(docs.drop("perplexity"), text).withColumn("_node", node).withColumn("_length", length)
                .join(spark.read.parquet(folder), "_node", "left")
                .withColumn("perplexity", F.exp(-(F.col("_log") + F.coalesce("_more", F.lit(0.0))) / F.col("_length")))
                .drop("_node", "_length", "_more", *ADDED.fieldNames()))

    def judge(self, docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
        """All rows and columns with `perplexity`, its `threshold` (infinite without one) and `accepted`."""
        scored = self.perplexity(docs.drop("threshold", "accepted"), text)
        if self.thresholds is not None:
            scored = (scored.join(self.thresholds, scored[lang].eqNullSafe(self.thresholds["_lang"]), "left")
                      .drop("_lang"))
        else:
            scored = scored.withColumn("threshold", F.lit(None).cast("double"))
        return (scored.withColumn("threshold", F.coalesce("threshold", F.lit(float("inf"))))
                .withColumn("accepted", F.col("perplexity") <= F.col("threshold")))


def _fit_ngrams(spark: SparkSession, counts: DataFrame) -> QualityModel:
    """Interpolated modified Kneser-Ney estimates from the counts (ngram, n) of long n-grams."""
    occurring = dict(counts.where("n <= 4").groupBy("n").agg(F.count("*")).collect())
    cut = F.element_at(F.array(*(F.lit(float(d)) for d in discounts_of(*(occurring.get(i, 0) for i in (1, 2, 3, 4)))[1:])),
                       F.least("n", F.lit(3)).cast("int"))
    context = F.shiftright("ngram", LONG.bits)
    followers = Window.partitionBy(context)  # a row for each symbol at most
    counts = (counts.withColumn("kept", F.col("n") - cut).withColumn("freed", F.sum(cut).over(followers))
              .withColumn("total", F.sum("n").over(followers)).checkpoint())
    table = np.zeros((2, SHORT.ngrams), np.float16)
    # In how many contexts a short n-gram occurs: as many rows as there are short n-grams, at most.
    contexts = counts.groupBy(F.col("ngram").bitwiseAND(F.lit(SHORT.ngrams - 1)).alias("ngram")).agg(F.count("*").alias("n"))
    ngrams, columns = gather(contexts.withColumn("group", F.lit(0)), 1)
    if len(ngrams):
        width = SHORT.ngrams >> SHORT.bits
        for i, (row,) in enumerate(log_probabilities(ngrams, columns, SHORT)):
            table[0, i * width:(i + 1) * width] = row
        weights = counts.groupBy(context.alias("context")).agg(F.first(F.log(F.col("freed") / F.col("total"))).alias("weight")).toArrow()
        table[1, weights["context"].to_numpy()] = weights["weight"].to_numpy()
    short = SharedTable(spark, table[0])

    def gain(batches):
        for batch in batches:
            ngram, n, kept, freed = (batch[c].to_numpy() for c in ("ngram", "n", "kept", "freed"))
            more = np.log1p(kept / (freed * np.exp(short.value[ngram & SHORT.ngrams - 1].astype(float))))
            yield pa.RecordBatch.from_arrays([batch["ngram"], pa.array(more), batch["n"]], names=["ngram", "gain", "n"])

    return QualityModel(spark, table, counts.mapInArrow(gain, "ngram int, gain double, n long").checkpoint())


def fit_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                quantile: float = QUANTILE) -> QualityModel:
    """Count the n-grams of all trusted documents and set each language's threshold.

    `trusted` holds the keys of trusted documents. Three quarters of them, by a hash of the key,
    train the model; the perplexities of the rest, which it hasn't seen, give the quantiles, for each
    language its own. A language with a single one of these has no spread of its own and takes that of
    all languages. One with none has nothing to be judged by: all its documents are accepted.
    """
    spark = docs.sparkSession
    trusted = trusted.select(F.col(key).alias("_key")).where("_key is not null").distinct()
    held = F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(4)) == 0
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where(~held)
    # Trusted keys grow with the corpus: the join is by shuffle at every size.
    counts = count_ngrams(known.join(trusted.hint("merge"), "_key").withColumn("_all", F.lit(0)), "_text", "_all", LONG)
    model = _fit_ngrams(spark, counts.select("ngram", "n").checkpoint())
    unseen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang")).where(held)
    scored = (model.perplexity(unseen, "_text").drop("_text").join(trusted, "_key")
              .select("_lang", "perplexity"))
    bound = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    found = scored.groupBy("_lang").agg(bound.alias("bound"), F.var_samp(F.log("perplexity")).alias("own"), F.count("*").alias("n")).checkpoint()
    common = found.agg(F.try_divide(F.sum(F.col("own") * (F.col("n") - 1)), F.sum(F.when(F.col("own").isNotNull(), F.col("n") - 1)))).first()[0]
    spread = F.sqrt(F.coalesce("own", F.lit(common).cast("double"))) / F.greatest(F.col("n") - 1, F.lit(1))
    found = found.select("_lang", (F.col("bound") * F.exp(ALLOWANCE * spread)).alias("threshold")).checkpoint()
    if not model.gains.isEmpty():
        model.thresholds = found
    return model


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of every document; documents labelled as good are the trusted text."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("quality = 1"))
    return model.judge(docs.select("doc_id", "lang", "text")).drop("text")
