"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.components import components
from gamepulse.llm.vectors import matrix, usable

#: Reference points, chosen far apart among SAMPLE vectors; a vector is described by its NEAREST of them.
PIVOTS, SAMPLE, NEAREST = 64, 2048, 6
#: Nearest pivots that two vectors must have in common to be compared; all of them where there are fewer.
SHARED = 3
#: Vectors of one posting list that meet in a task at a time, and rows that a task gets at least.
BLOCK, ROWS = 4096, 20_000


def _spread(sample: np.ndarray) -> np.ndarray:
    """PIVOTS of the sample, each the farthest from those before it.

    Pivots drawn at random would crowd where many vectors are nearly equal, and noise would order them.
    """
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _postings(pivots: np.ndarray):
    """node, weight, label, vector -> a row for each SHARED of its nearest pivots, as bits of `pivots`."""
    picks = np.array(list(combinations(range(min(NEAREST, len(pivots))), min(SHARED, len(pivots)))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = np.argsort(-(matrix(batch["vector"]) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
            bits = np.uint64(1) << near.astype(np.uint64)
            every = np.bitwise_or.reduce(bits, axis=1)
            some = np.bitwise_or.reduce(bits[:, picks], axis=2)
            at = pa.array(np.repeat(np.arange(len(batch)), len(picks)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(at) for c in ("node", "weight", "label", "vector")), pa.array(every.view(np.int64)).take(at),
                 pa.array(some.ravel().view(np.int64))], names=["node", "weight", "label", "vector", "pivots", "list"])
    return rows


def _pairs(cosine: float):
    """Compare the vectors of the posting lists in a table; each pair only in its first common list."""
    def compare(table: pa.Table) -> pa.Table:
        lists = np.stack([table[c].to_numpy() for c in ("label", "list", "x", "y")])
        order = np.lexsort(lists)
        lists = lists[:, order]
        node, weight, every, part = (table[c].to_numpy()[order] for c in ("node", "weight", "pivots", "part"))
        every, key, vectors = every.view(np.uint64), lists[1].view(np.uint64), matrix(table["vector"])[order]
        change = np.append(np.flatnonzero(np.any(lists[:, 1:] != lists[:, :-1], axis=0)) + 1, len(node))
        end = np.repeat(change, np.diff(np.concatenate([[0], change])))
        cross = lists[2] != lists[3]
        count, group, links = np.zeros(len(node), np.int64), np.arange(len(node)), []
        i, step = np.arange(len(node)), 0
        while True:
            step += 1
            i = i[i + step < end[i]]
            if not len(i):
                break
            j = i + step
            common = every[i] & every[j]
            first = np.zeros_like(common)
            for _ in range(SHARED):  # the lowest pivots in common name the list where this pair counts
                low = common & (~common + np.uint64(1))
                first |= low
                common ^= low
            use = (first == key[i]) & (~cross[i] | (part[i] != part[j]))
            a, b = i[use], j[use]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            a, b = a[near], b[near]
            np.add.at(count, a, weight[b])
            np.add.at(count, b, weight[a])
            while (group[group] != group).any():
                group = group[group]
            apart = group[a] != group[b]  # of the links, enough to connect what is linked
            for p, q in zip(a[apart], b[apart]):
                while group[p] != p:
                    p = group[p]
                while group[q] != q:
                    q = group[q]
                if p != q:
                    group[max(p, q)] = min(p, q)
                    links.append((node[p], node[q]))
        linked = np.flatnonzero(count)
        a = np.concatenate([node[linked], np.array([x[0] for x in links], np.int64)])
        b = np.array([x[1] for x in links], np.int64)
        return pa.table({"a": pa.array(a), "b": pa.array(np.concatenate([a[:len(linked)], b])),
                         "links": pa.array(np.concatenate([count[linked], np.zeros(len(b), np.int64)]))})
    return compare


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `cosine`.

    Returns key, `n_links` (other rows linked directly), `component_id` (the smallest key that is
    reachable by links) and `kept` (whether the row has it). Vectors that can't be compared
    (null, zero, not finite, of another length) and rows with a null label link with nothing.
    A null key is never a component's; repeated rows link with each other and are all returned.

    Equal vectors collapse to one node with a weight first. Each node enters the posting lists of
    all SHARED of its NEAREST pivots, so two vectors meet where they have that many in common,
    are counted in one list only, and cosines decide. Long lists are dealt as pairs of blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("node", F.when(usable(rows, "vector") & F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.count("*").alias("weight"), F.xxhash64(F.first("label")).alias("label"), F.first("vector").alias("vector")))
    nodes = nodes.checkpoint()
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toArrow()
    small = rows.select("key", "node")
    if len(sample):
        lists = nodes.mapInArrow(_postings(_spread(matrix(sample["vector"]))), f"node long, weight long, label long, vector {nodes.schema['vector'].dataType.simpleString()}, pivots long, list long")
        sizes = lists.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
        tasks = int(-(-nodes.count() * len(list(combinations(range(NEAREST), SHARED))) // ROWS))
        dealt = (lists.join(sizes, ["label", "list"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                 .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other"))
                 .withColumn("task", F.pmod(F.xxhash64("label", "list", "x", "y"), F.lit(tasks))).drop("parts", "other"))
        found = dealt.groupBy("task").applyInArrow(_pairs(cosine), "a long, b long, links long").checkpoint()
    else:
        found = spark.createDataFrame([], "a long, b long, links long")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = components(found, "a", "b")
    # Both stored first, as Spark splits a join at a hot key only where its sides come straight from a shuffle.
    nodes = (nodes.select("node", "weight").join(counts, "node", "left").join(roots, "node", "left")
             .select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root")).checkpoint())
    smallest = small.join(nodes, "node").groupBy("root").agg(F.min("key").alias("component_id")).checkpoint()
    return (small.join(nodes, "node", "left").join(smallest, "root", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
