"""From raw documents to token ids: drop toxic and poor text and near copies, mix languages, encode.

Each stage takes (spark, docs, folder of the tables) and works on all that the one before kept.
All but the last return the columns of `documents`. Stages read doc_id, text, lang and source; other
columns may have any name and pass through. Null and empty texts are never toxic, poor or copies,
repeated rows count once from the third stage on, and an empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm import bpe, mixing, neardup, quality, toxicity
from gamepulse.session import new_work_dir


#: Texts whose sets of five-word shingles are similar by so many percent are near copies.
NEAR = 80

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage whose operators see neutral names for the columns that it doesn't read, so that none clashes."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "lang", "source") else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), root).toDF(*docs.columns)
    return renamed


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents whose toxicity score reaches the threshold."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return model.score(docs, score="_score").where(F.col("_score") < toxicity.THRESHOLD).drop("_score")


@keeps_columns
def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that a model of trusted text finds too surprising for their language.

    The verdict depends on text and language alone, so hashes of the rejected ones are written and
    the planner, knowing their size, joins them to the documents; whole texts stay in place if it can.
    """
    trusted = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    same, folder = F.xxhash64("text", "lang"), new_work_dir(spark, "rejected")
    judged = quality.fit_quality(docs, trusted).judge(docs.select("text", "lang", same.alias("_rejected")))
    judged.where("not accepted").select("_rejected").distinct().write.parquet(folder)
    return docs.join(spark.read.parquet(folder), same == F.col("_rejected"), "anti")


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; repeated rows count once."""
    kept = neardup.near_duplicates(docs, percent=NEAR).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    same = Window.partitionBy("doc_id", "_text").orderBy("_text")
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept"))).withColumn("_text", F.xxhash64("text"))
            .withColumn("_place", F.row_number().over(same)).where("_place = 1").select(docs.columns))


@keeps_columns
def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows repeated until the languages' tokens stand in the target ratio; every document stays."""
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    mixed = mixing.mix(docs, labelled, mixing.LANGUAGE_WEIGHTS, lowest=1.0)
    return mixing.take_at_rates(mixed).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every row, by the vocabulary in TOKENIZER_DIR."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below spark.checkpoint.dir and read again."""
    shared = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    folder, docs = f"{shared}/corpus-{uuid4().hex}", spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
