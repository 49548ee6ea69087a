"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.vectors import matrix, usable

#: Neighbours of a node in the graph, and as many of those that have it as a neighbour.
DEGREE = 24
#: Neighbours of neighbours are joined until a round changes no more than this share of the links.
SETTLED = 0.01
#: Nodes that one task compares at a time.
BLOCK = 1024
#: The search keeps so many nearest nodes for a query, and follows so many of them in a step.
POOL, STEP = 400, 100
#: How far a score in single precision may be off.
ROUNDING = 1e-5
#: Where a search may begin besides the query's own node.
SEEDS = 32


def _best(scores: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row the k highest finite scores: row, column, score."""
    k = min(k, scores.shape[1])
    at = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(scores, at, 1)
    row, place = np.nonzero(np.isfinite(found))
    return row, columns[at[row, place]], found[row, place]


def _links(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score.astype(np.float32))], names=["node", "other", "score"])


def _top(links: DataFrame) -> DataFrame:
    """The DEGREE nearest others of each node, each once; `fresh` if all its rows are."""
    order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return (links.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= DEGREE))


def _start(nodes: DataFrame, blocks: int, seed: int) -> DataFrame:
    """First neighbours: nodes that lie close along a random direction are compared with each other."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = matrix(batch["vector"])
                along = unit @ np.random.default_rng(seed).standard_normal(unit.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along)], names=["node", "vector", "along"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            table = pa.Table.from_batches(held)
            node, unit = table["node"].to_numpy(), matrix(table["vector"], np.float32)
            for first in range(0, len(node), BLOCK):  # a range may hold more than a block
                own, part = node[first:first + BLOCK], unit[first:first + BLOCK]
                scores = part @ part.T
                np.fill_diagonal(scores, -np.inf)
                row, other, score = _best(scores, own, DEGREE)
                yield _links(own[row], other, score)

    kind = nodes.schema["vector"].dataType.simpleString()
    return (nodes.mapInArrow(project, f"node long, vector {kind}, along double").repartitionByRange(blocks, "along")
            .sortWithinPartitions("along").select("node", "vector").mapInArrow(compare, "node long, other long, score float"))


def _meet(table: pa.Table) -> pa.Table:
    """centre, node, code, floor -> better neighbours among the nodes that share a centre.

    `code` is the node's vector in one byte a component, `floor` the score of its last neighbour.
    """
    centre = table["centre"].to_numpy()
    order = np.argsort(centre, kind="stable")
    centre, node, floor = centre[order], table["node"].to_numpy()[order], table["floor"].to_numpy()[order]
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(len(node), -1)[order].astype(np.float32)
    codes /= np.linalg.norm(codes, axis=1)[:, None]
    bounds = np.append(np.flatnonzero(np.concatenate([[True], centre[1:] != centre[:-1]])), len(centre))
    found: list[tuple] = []
    for a, b in zip(bounds, bounds[1:]):
        scores = codes[a:b] @ codes[a:b].T
        i, j = np.nonzero((scores > floor[a:b, None]) & (node[a:b, None] != node[None, a:b]))
        found.append((node[a + i], node[a + j], scores[i, j]))
    own, other, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((other, -score, own))
    own, other, score = own[order], other[order], score[order]
    fresh = np.ones(len(own), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (other[1:] != other[:-1])
    own, other, score = own[fresh], other[fresh], score[fresh]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    keep = place < DEGREE
    return pa.Table.from_batches([_links(own[keep], other[keep], score[keep])])


def _both_ways(graph: DataFrame, seed: int) -> DataFrame:
    """centre, node: each node with its neighbours, and with DEGREE of those that have it as theirs."""
    chance = Window.partitionBy("other").orderBy(F.xxhash64("node", F.lit(seed)))
    back = graph.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= DEGREE)
    return (graph.select(F.col("node").alias("centre"), F.col("other").alias("node"))
            .unionByName(back.select(F.col("other").alias("centre"), "node")).distinct())


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """NN-descent over nodes (node, vector): the links node, other, score, DEGREE for each node.

    Every round joins nodes with the neighbours of their neighbours, in both directions, and keeps
    the nearest, until the links have settled; larger tables take more rounds. Vectors travel in one byte a component, and only finds that improve a node's list
    leave a task.
    """
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = matrix(batch["vector"])
                code = np.rint(unit / np.abs(unit).max(1, keepdims=True) * 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays([batch["node"], pa.array([c.tobytes() for c in code], pa.binary())], names=["node", "code"])

    total = nodes.count()
    blocks = -(-total // BLOCK) or 1
    graph = _top(_start(nodes, blocks, 1).unionByName(_start(nodes, blocks, 2)).withColumn("fresh", F.lit(True))).checkpoint()
    codes = nodes.select("node", "vector").mapInArrow(shorten, "node long, code binary").checkpoint()
    turn, changed, links = 0, 1, 1
    while changed > SETTLED * links:
        floors = graph.groupBy("node").agg(F.when(F.count("*") == DEGREE, F.min("score")).alias("floor"))
        known = codes.join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(-2.0)).cast("float"))
        met = (_both_ways(graph, turn).join(known, "node")
               .groupBy(F.pmod(F.xxhash64("centre"), F.lit(blocks)).alias("task")).applyInArrow(_meet, "node long, other long, score float"))
        graph = _top(graph.select("node", "other", "score", F.lit(False).alias("fresh"))
                     .unionByName(met.withColumn("fresh", F.lit(True)))).checkpoint()
        turn += 1
        changed, links = graph.agg(F.count_if("fresh"), F.count("*")).first()
    return graph.select("node", "other", "score")


def _measure(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Score the nodes that queries ask a block for: query, node, score, at most POOL a query."""
    out: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(asked) and len(held):
        node, unit = held["node"].to_numpy(), matrix(held["vector"], np.float32)
        order = np.argsort(node)
        node, unit = node[order], unit[order]
        for query, vector, wanted in zip(asked["query"].to_pylist(), matrix(asked["vector"], np.float32), asked["wanted"].to_pylist()):
            at = np.searchsorted(node, np.array(wanted))
            score = unit[at] @ vector
            best = np.argsort(-score, kind="stable")[:POOL]
            out.append((np.full(len(best), query), node[at[best]], score[best]))
    query, found, score = (np.concatenate(x) for x in zip(*out))
    return pa.table({"query": pa.array(query), "node": pa.array(found), "score": pa.array(score.astype(np.float32))})


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy search for queries (query, vector, node or null): query, node, score of the POOL nearest found.

    A search starts at the query's own node, if it has one, and at a few seeds, and follows the
    links of its nearest unvisited nodes until all it keeps have been visited.
    """
    blocks = -(-nodes.count() // (4 * BLOCK)) or 1
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block")
    stored = nodes.select(block, "node", "vector")
    links = _both_ways(graph, -1).groupBy("centre").agg(F.collect_list("node").alias("others")).checkpoint()
    seeds = nodes.orderBy(F.xxhash64("node"), "node").limit(SEEDS).select("node")
    wanted = (queries.select("query", "node").where("node is not null")
              .unionByName(queries.select("query").crossJoin(F.broadcast(seeds))).distinct())  # SEEDS rows
    pool = None
    while True:
        asked = (wanted.groupBy("query", block).agg(F.collect_list("node").alias("wanted"))
                 .join(queries.select("query", "vector"), "query"))
        scored = (asked.groupBy("block").cogroup(stored.groupBy("block"))
                  .applyInArrow(_measure, "query long, node long, score float").withColumn("visited", F.lit(False)))
        nearest = Window.partitionBy("query").orderBy(F.desc("score"), "node")
        unvisited = Window.partitionBy("query", "visited").orderBy(F.desc("score"), "node")
        pool = ((scored if pool is None else pool.unionByName(scored)).groupBy("query", "node")
                .agg(F.max("score").alias("score"), F.max("visited").alias("visited"))
                .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= POOL)
                .withColumn("follow", ~F.col("visited") & (F.row_number().over(unvisited) <= STEP)).drop("place").checkpoint())
        if pool.where("follow").isEmpty():
            return pool.select("query", "node", "score")
        wanted = (pool.where("follow").select("query", F.col("node").alias("centre")).join(links, "centre")
                  .select("query", F.explode("others").alias("node")).distinct())
        pool = pool.select("query", "node", "score", (F.col("visited") | F.col("follow")).alias("visited"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest found of all vectors for each query by cosine, other than the query's own row.

    `queries` has the columns key and vector. Returns `query_id`, `rank` from 1, key and `score`;
    equal scores go to the smaller key. Vectors that can't be compared (null, zero, not finite, of
    another length) and null keys take no part; rows that repeat a key and its vector count once.

    Equal vectors are one node of the graph, which keeps its k + 1 smallest keys: no answer needs
    more. The final scores are computed in double precision on the vectors as given.
    """
    kind = vectors.schema[vector].dataType.simpleString()
    rows = (vectors.where(usable(vectors, vector) & F.col(key).isNotNull())
            .select(F.xxhash64(vector).alias("node"), F.col(key).alias("id"), F.col(vector).alias("vector")))
    nodes = rows.groupBy("node").agg(F.first("vector").alias("vector")).checkpoint()
    smallest = Window.partitionBy("node").orderBy("id")
    ids = (rows.select("node", "id").distinct().withColumn("place", F.row_number().over(smallest))
           .where(F.col("place") <= k + 1).select("node", "id"))
    asked = (queries.where(usable(vectors, vector) & F.col(key).isNotNull())
             .select(F.col(key).alias("query_id"), F.col(vector).cast(kind).alias("vector")).dropDuplicates(["query_id", "vector"])
             .withColumn("query", F.xxhash64("query_id", "vector")).withColumn("node", F.xxhash64("vector")))
    known = nodes.select(F.col("node").alias("own"))
    asked = (asked.join(known, asked["node"] == known["own"], "left").withColumn("node", F.col("own")).drop("own").checkpoint())
    found = search(neighbour_graph(nodes), nodes, asked)
    # One node may be the query itself. Those within a rounding error of the last place are ranked exactly too.
    close = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    last = F.min(F.when(F.col("place") <= k + 1, F.col("score"))).over(Window.partitionBy("query"))
    found = found.withColumn("place", F.row_number().over(close)).withColumn("last", last).where(F.col("score") >= F.col("last") - ROUNDING)

    def dot(a: str, b: str):
        both = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(both, F.lit(0.0), lambda s, x: s + x)

    exact = (found.select("query", "node").join(nodes, "node").join(asked.select("query", "query_id", F.col("vector").alias("wanted")), "query")
             .select("query", "query_id", "node", (dot("vector", "wanted") / (F.sqrt(dot("vector", "vector")) * F.sqrt(dot("wanted", "wanted")))).alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (exact.join(ids, "node").where("id <> query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 50 = 0"))
