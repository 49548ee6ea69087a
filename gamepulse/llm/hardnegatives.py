"""Hard negatives for contrastive training: one-bit codes rule out rows, whole numbers score the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One-bit codes of a row and of an anchor. Each describes what those before it leave over.
ROW_CODES, ANCHOR_CODES = 4, 6
#: Rows and anchors that meet in a task, and pairs that it estimates at a time: as many as a processor's cache holds.
ROWS, ANCHORS, PAIRS = 16_384, 65_536, 1 << 18
#: So many times the rows asked for are scored first, to tell what others must reach.
FIRST = 4
#: Rounding of the estimates, as a share of the product of both lengths.
ROUNDING = 1e-5


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors turned in a random direction, in a multiple of 64 dimensions."""
    wide = -(-vectors.shape[1] // 64) * 64
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((wide, vectors.shape[1])))
    return vectors @ turn.T


def encode(vectors: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of vectors: bits (n, codes, words), alignments (n, codes) and the length left over.

    A code has the signs of the rotated vector. Its alignment, the inner product of the vector with
    the code's own unit vector, tells how much of the vector the code explains.
    """
    rest = _rotated(vectors.astype(np.float64))
    wide, bits, aligned = rest.shape[1], [], []
    for _ in range(codes):
        up = rest >= 0
        bits.append(np.packbits(up, axis=1).view(np.uint64))
        aligned.append(np.abs(rest).sum(1) / np.sqrt(wide))
        rest = rest - np.where(up, 1, -1) * (aligned[-1] / np.sqrt(wide))[:, None]
    return np.stack(bits, 1), np.stack(aligned, 1), np.linalg.norm(rest, axis=1)


class Coded:
    """The rows of a table with their codes in numpy."""

    def __init__(self, table: pa.Table):
        self.key, self.label = table["key"].to_numpy(), table["label"].to_numpy()
        self.vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.aligned = table["aligned"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(*self.aligned.shape, -1)
        self.rest, self.length = table["rest"].to_numpy(), np.linalg.norm(self.vectors.astype(np.float64), axis=1)

    def estimates(self, part: slice, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of a part of these vectors with all rows, and how far off they may be.

        With v = c + r for the coded part c and the rest r, vw' is cc' + rw' + cr'. Popcounts give the
        first term, and by Cauchy-Schwarz the others are at most |r||w'| + |c||r'|.
        """
        wide = self.bits.shape[2] * 64
        total = np.zeros((part.stop - part.start, len(rows.key)), np.float32)
        for i in range(self.bits.shape[1]):
            for j in range(rows.bits.shape[1]):
                apart = np.zeros(total.shape, np.float32)
                for word in range(self.bits.shape[2]):
                    apart += np.bitwise_count(self.bits[part, i, word, None] ^ rows.bits[None, :, j, word])
                apart *= -2 / wide
                apart += 1
                apart *= self.aligned[part, i, None].astype(np.float32)
                apart *= rows.aligned[:, j].astype(np.float32)
                total += apart
        own, rest = self.length[part, None], self.rest[part, None]
        return total, (rest * rows.length + (own + rest) * rows.rest + ROUNDING * own * rows.length).astype(np.float32)

    def scores(self, rows: Coded, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Exact inner products of the pairs i, j."""
        step = PAIRS // self.vectors.shape[1] + 1
        parts = [np.einsum("ij,ij->i", self.vectors[i[a:a + step]], rows.vectors[j[a:a + step]]) for a in range(0, len(i), step)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def needed(self, part: slice, rows: Coded, estimate: np.ndarray, slack: np.ndarray, allowed: np.ndarray,
               low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """Which pairs may be among the k best allowed ones with low <= score <= high of their anchor.

        The rows that look best are scored first. Where k of them count, others must be able to reach the last.
        """
        above, below = estimate + slack, estimate - slack
        able = allowed & (above >= low[:, None]) & (below <= high[:, None])
        likely = np.where(able & (estimate <= high[:, None]), estimate, -np.inf)
        few = min(FIRST * k, likely.shape[1])
        at = np.argpartition(-likely, few - 1, axis=1)[:, :few]
        score = np.einsum("ic,ijc->ij", self.vectors[part], rows.vectors[at]).astype(np.float64)
        score[~np.isfinite(np.take_along_axis(likely, at, 1)) | (score < low[:, None]) | (score > high[:, None])] = -np.inf
        if few >= k:
            able &= above >= np.partition(score, few - k, axis=1)[:, few - k, None]
        return able


def _top(rows: Coded, i: np.ndarray, j: np.ndarray, score: np.ndarray, good: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor the k best good pairs."""
    i, j, score = i[good], j[good], score[good]
    order = np.lexsort((rows.key[j], -score, i))
    order = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
    return i[order], j[order], score[order]


def _search(kind: str, k: int, least: int = 0, most: int = 0):
    """A function of anchors and rows: the positives of each anchor, or the negatives of each positive."""
    def bands(positives: list[list]) -> Iterator[tuple[np.ndarray, ...]]:
        """Of each anchor's first positive, second and so on: id, score, and the band of its negatives."""
        for place in range(max(map(len, positives))):
            has = np.array([len(p) > place for p in positives])
            key, score = (np.array([p[place][c] if len(p) > place else 0 for p in positives], np.int64) for c in ("id", "score"))
            yield key, score, np.where(has, -(-score * least // 100), np.inf), np.where(has, score * most // 100, -np.inf)

    def compare(anchors: pa.Table, table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(table):
            own, rows = Coded(anchors), Coded(table)
            step = max(1, PAIRS // len(rows.key))
            for first in range(0, len(own.key), step):
                part = slice(first, min(first + step, len(own.key)))
                n, same = part.stop - first, own.label[part, None] == rows.label
                if kind == "positives":
                    allowed, every = same & (own.key[part, None] != rows.key), np.full(n, np.inf)
                    asked = [(own.key[part], np.zeros(n, np.int64), -every, every)]
                else:
                    allowed, asked = ~same, list(bands(anchors["positives"].slice(first, n).to_pylist()))
                estimate, slack = own.estimates(part, rows)
                needed = np.logical_or.reduce([own.needed(part, rows, estimate, slack, allowed, low, high, k) for *_, low, high in asked])
                i, j = np.nonzero(needed)
                score = own.scores(rows, i + first, j)
                for positive, high_score, low, high in asked:
                    a, b, best = _top(rows, i, j, score, (score >= low[i]) & (score <= high[i]), k)
                    found.append((own.key[part][a], rows.key[b], best, positive[a], high_score[a]))
        return pa.table(dict(zip(("anchor", "id", "score", "positive", "positive_score"), map(np.concatenate, zip(*found)))))
    return compare


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search) -> DataFrame:
    """Every block of anchors with every block of rows."""
    def dealt(frame: DataFrame, own: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("key"), F.lit(blocks[own])).cast("int")
        names = ("a", "r") if own == 0 else ("r", "a")
        return frame.withColumn(names[0], mine).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))).groupBy("a", "r")
    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(search, "anchor long, id long, score long, positive long, positive_score long")


def _with_codes(rows: DataFrame, codes: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bits, aligned, rest = encode(batch["vector"].flatten().to_numpy().reshape(len(batch), -1), codes)
                bounds = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * codes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()),
                                                  pa.ListArray.from_arrays(bounds, pa.array(aligned.ravel())), pa.array(rest)], names=[*batch.schema.names, "bits", "aligned", "rest"])
    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("bits", T.BinaryType()), T.StructField("aligned", T.ArrayType(T.DoubleType())),
                                              T.StructField("rest", T.DoubleType())]))


def hard_negatives(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "vector", label: str = "label",
                   positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    `vector` holds whole numbers, a score is their inner product; sums must fit in 63 bits. `anchor`
    tells which rows are anchors. An anchor's positives are the `positives` best other rows of its label;
    for each, the `negatives` best rows of other labels are returned whose score lies between `least` and
    `most` percent of the positive's. Equal scores go to the smaller key. Returns anchor_id,
    positive_id, rank from 1, negative_id, positive_score and negative_score.

    Rows with a null key, label, vector or component take no part, nor do those of another length than
    most. Repeated rows count once.

    The result is exact: codes give an interval that holds a pair's score, and only pairs whose interval
    can't matter are left out. Blocks of anchors meet blocks of rows, so no task or driver holds them all.
    """
    given = rows.select(F.col(key).cast("long").alias("key"), F.xxhash64(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"), anchor.alias("is_anchor"),
                        F.col(label).isNotNull().alias("labelled"))
    given = given.where(F.col("key").isNotNull() & F.col("labelled") & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).drop("labelled")
    usual = given.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    given = given.where(F.size("vector") == (usual[0] if usual else 0)).distinct()
    coded, anchors = _with_codes(given.drop("is_anchor"), ROW_CODES).checkpoint(), _with_codes(given.where("is_anchor").drop("is_anchor"), ANCHOR_CODES).checkpoint()
    blocks = -(-anchors.count() // ANCHORS) or 1, -(-coded.count() // ROWS) or 1
    nearest = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = (_meet(anchors, coded, blocks, _search("positives", positives)).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
            .groupBy(F.col("anchor").alias("key")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    hardest = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return (_meet(anchors.join(near, "key"), coded, blocks, _search("negatives", negatives, least, most))
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, in steps of 1/256; every seventh row counts to the next label."""
    table, infinite = spark.read.parquet(f"{root}/embeddings.parquet"), float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = table.select("vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
                        F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 50 == 0)
