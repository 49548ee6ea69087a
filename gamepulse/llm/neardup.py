"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.components import components
from gamepulse.llm.shingles import mix, shingle_hashes, word_hashes
from gamepulse.llm.text import pieces, segment_reduce

#: Permutations; each gives two values of the signature, its minimum and its maximum.
PERMUTATIONS = 96
#: Highest chance that sets which are just similar enough share no band, and so never meet.
MISSED = 3e-7
#: A pair isn't compared if its share of equal signature values is so many standard deviations too low.
DEVIATIONS = 6
#: Shingles that a task compares with each other at a time; a text counts as 500 at least.
BLOCK = 2_000_000
#: Bytes of text hashed at once, so that the hashes stay in the processor's cache.
STEP = 1 << 20


def band_width(percent: int) -> int:
    """Signature values to a band: as many as find sets of this similarity; more would lose some, fewer join strangers."""
    for width in range(2 * PERMUTATIONS, 0, -1):
        if (1 - (percent / 100) ** width) ** (2 * PERMUTATIONS // width) <= MISSED:
            return width
    raise ValueError(f"sets that are similar by only {percent} percent can't be found reliably")


def _signature(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minima and maxima of each set under all permutations: two arrays, permutations x sets."""
    short = (hashes >> np.uint64(8)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
    low, high = (np.zeros((PERMUTATIONS, len(bounds) - 1), np.uint32) for _ in range(2))
    for i in range(PERMUTATIONS):
        values = (short ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint32(1))
        low[i] = segment_reduce(np.minimum, values, bounds, 0)
        high[i] = segment_reduce(np.maximum, values, bounds, 0)
    return low, high


def _bands(low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key for each band: sets x bands. Minima and maxima of different permutations take turns in it."""
    values = np.stack([low, np.roll(high, -(PERMUTATIONS // 2), axis=0)], axis=1).reshape(2 * PERMUTATIONS, -1)
    keys = np.zeros((low.shape[1], len(values) // width), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(low.shape[1], band + 1, np.uint64)
        for value in values[band * width:(band + 1) * width]:
            key = mix(key ^ value.astype(np.uint64))
        keys[:, band] = key
    return keys


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A hash of each whole set; null for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, 7))])
    return pa.array(mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64), mask=np.diff(bounds) == 0)


def sketch(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """For each document: key, `n_shingles`, `node` (a hash of its whole set, null if empty), `bands`."""
    width = band_width(percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch["text"], STEP):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
                n = np.diff(bounds)
                keys = _bands(*_signature(hashes, bounds), width).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch["key"].slice(first, end - first), pa.array(n.astype(np.int64)), _nodes(hashes, bounds), bands],
                                                 names=[key, "n_shingles", "node", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(rows, f"`{key}` {kind}, n_shingles long, node long, bands array<long>"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, text -> node, its shingles as bytes, and a byte of each signature value."""
    for batch in batches:
        for first, end, data, offsets in pieces(batch["text"], STEP):
            hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
            marks = np.concatenate(_signature(hashes, bounds)).astype(np.uint8).T
            raw = hashes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [_nodes(hashes, bounds), batch["node"].slice(first, end - first), batch["cluster"].slice(first, end - first), batch["parts"].slice(first, end - first),
                 pa.array([raw[8 * a:8 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                 pa.array([m.tobytes() for m in marks], pa.binary())], names=["found", "node", "cluster", "parts", "hashes", "marks"])


def _linker(percent: int):
    """Finds links within a group of sets: enough of them to connect what is linked."""
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5

    def links(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        size = np.array([len(s) for s in sets])
        group, found = np.arange(len(nodes)), []
        for i in range(1, len(nodes)):
            other = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i])))
            alike = np.count_nonzero(marks[other] == marks[i], axis=1) if len(other) else other
            order = np.argsort(-alike, kind="stable")
            other = other[order][alike[order] >= least * marks.shape[1]]
            while len(other):
                j, other = other[0], other[1:]
                at = np.minimum(np.searchsorted(sets[i], sets[j]), size[i] - 1)
                both = int(np.count_nonzero(sets[i][at] == sets[j]))
                if 100 * both >= percent * (size[i] + size[j] - both):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
                    other = other[group[other] != group[i]]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar by `percent` or more.

    Returns key, `n_shingles`, `component_id` (the smallest key reachable over links) and `kept`
    (whether the row has that key). Rows without words link with nothing. A row with a null key
    belongs to the group of rows whose set equals its own. Repeated rows are all returned.

    Equal sets collapse to one node first. Nodes that share a band form clusters, and each
    cluster's sets meet once: signatures pick the pairs worth comparing, whole sets decide.
    Clusters beyond a block's size are dealt to tasks as pairs of blocks, so every pair still
    meets; their cost grows with the square of the number of different texts in the cluster.
    """
    rows = sketch(docs, key, text, percent).checkpoint()
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min(key).alias("key"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")))
    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre <> last")
    clusters = components(keys.join(shared, "band").select("node", "centre"), "node", "centre")
    members = clusters.join(nodes.where("key is not null").select("node", "key", "n"), "node")
    parts = (members.groupBy("root").agg(F.sum(F.greatest("n", F.lit(500))).alias("work"))
             .select("root", F.ceil(F.col("work") / BLOCK).cast("int").alias("parts")))
    members = members.join(parts, "root").select("key", "node", F.col("root").alias("cluster"), "parts")
    chosen = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(members, "key")
              .select("node", "cluster", "parts", "text")
              .mapInArrow(_sets, "found long, node long, cluster long, parts int, hashes binary, marks binary")
              .where("found = node")  # a key may stand for several texts
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "hashes", "marks", "cluster", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    links = chosen.groupBy("cluster", "x", "y").applyInArrow(_linker(percent), "a long, b long")
    roots = components(links, "a", "b")
    rows = rows.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Stored first, as Spark splits a hot root only where no side of the join is an aggregate by it.
    smallest = rows.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id")).checkpoint()
    return (rows.join(smallest, "root", "left")
            .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
