"""How the word use of sources differs within a language: hash-consed trees of term counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.shingles import mix, run_hashes
from gamepulse.llm.text import LOWER, pieces, runs, take_runs

#: A term belongs to a language's vocabulary if so many of its documents have it.
LEAST_DOCS = 3
#: Shares of all words are whole numbers of this part.
UNIT = 1_000_000_000
#: The highest-ranked terms that are reported for each source.
TOP_TERMS = 200
#: About so many terms of a language make a tree, and so many sources meet in a task at a time.
BLOCK, TILE = 8192, 64
#: A language's rows are split by so many salts where they meet its totals.
SALTS = 64
#: Terms are runs of ASCII letters and non-ASCII bytes.
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: The count of leaves that only fill up a tree.
FILLER = -1


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, `n` occurrences and `docs` documents with it, from lang, source and text.

    A task sends one row for each term of a source in a piece of text; Spark sums them by key.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [batch[c].dictionary_encode() for c in ("lang", "source")]
            group = codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy()
            for row, end, data, offsets in pieces(batch["text"]):
                first, last, bounds = runs(data, offsets, LETTERS)
                if not len(first):
                    continue
                doc = np.repeat(np.arange(row, end), np.diff(bounds))
                key = run_hashes(data, first, last) ^ mix(group[doc].astype(np.uint64), 7)
                order = np.argsort(key, kind="stable")  # documents stay in order
                key, doc = key[order], doc[order]
                fresh = np.concatenate([[True], key[1:] != key[:-1]])
                at = np.flatnonzero(fresh)
                other = np.concatenate([[True], doc[1:] != doc[:-1]]) | fresh
                one = order[at]
                own = pa.array(doc[at])
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(own), batch["source"].take(own), take_runs(LOWER[data], first[one], last[one]),
                     pa.array(np.diff(np.append(at, len(key)))), pa.array(np.add.reduceat(other.astype(np.int64), at))],
                    names=["lang", "source", "term", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(rows, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), exact for totals below 9 * 10^15; 0 for a filler."""
    whole, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts + 1
    for _ in range(3):  # long division by the thousand, as the product may pass 64 bits
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return np.where(counts == FILLER, 0, whole + 1)


def surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q), 0 for fillers."""
    return (p - q) ** 2 // np.maximum(q, 1)


class Forest:
    """A segment tree for each row of `counts` (sources x term ids), in which equal subtrees are one node.

    Nodes are numbered level by level from the leaves; `children` has the two nodes below each node
    of a level, and `roots` each row's highest node.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, int(counts.shape[1] - 1).bit_length())
        counts = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=FILLER)
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, size, self.children = nodes.reshape(counts.shape), len(self.leaves), []
        while nodes.shape[1] > 1:
            pairs, below = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.stack(np.divmod(pairs, size)))
            nodes, size = below.reshape(len(nodes), -1), len(pairs)
        self.roots = nodes[:, 0]

    def price(self, a: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The summed surprise of row a against each of the other rows.

        Both trees are walked together, level by level. A pair of nodes that was met is not walked
        again: its price is looked up wherever it stands.
        """
        size = len(self.leaves) if not self.children else max(len(self.leaves), *(c.shape[1] for c in self.children))
        which, x, y, met = np.arange(len(others)), np.full(len(others), self.roots[a]), self.roots[others], []
        for children in reversed(self.children):
            keys = (np.concatenate([which, which]) * size + children[:, x].ravel()) * size + children[:, y].ravel()
            keys, place = np.unique(keys, return_inverse=True)
            met.append(place.reshape(2, -1))
            keys, y = np.divmod(keys, size)
            which, x = np.divmod(keys, size)
        prices = surprise(shares(self.leaves[x], totals[a]), shares(self.leaves[y], totals[others][which]))
        for place in reversed(met):
            prices = prices[place[0]] + prices[place[1]]
        return prices


def _compare(table: pa.Table) -> pa.Table:
    """The rows of one block of terms and two tiles of sources -> lang, source, part, item, value.

    Rows without a term name the sources; those with one have its count `n` in a source, and in `n_all`
    that in the language. `size` is the number of the block's terms, `total` and `total_all` are the sums of count + 1 over the whole vocabulary.
    """
    table = table.combine_chunks()
    x, y, named = table["x"][0].as_py(), table["y"][0].as_py(), pc.is_null(table["term"])
    sources, rows = table.filter(named), table.filter(pc.invert(named))
    names, total, tile = sources["source"], sources["total"].to_numpy(), sources["tile"].to_numpy()
    source = pc.index_in(rows["source"], names).to_numpy()
    terms = rows["term"].combine_chunks().dictionary_encode()
    term, n, n_all = terms.indices.to_numpy(), rows["n"].to_numpy(), rows["n_all"].to_numpy()
    # Terms of like frequency get neighbouring ids, so that trees have more subtrees in common.
    frequency = np.zeros(len(terms.dictionary), np.int64)
    frequency[term] = n_all
    place = np.empty(len(frequency), np.int64)
    place[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
    # Terms that none of these sources has are in the block all the same.
    counts = np.zeros((len(names), sources["size"][0].as_py()), np.int64)
    counts[source, place[term]] = n
    forest, out = Forest(counts), []

    def add(part: str, own: np.ndarray, items: pa.ChunkedArray, values: np.ndarray) -> None:
        out.append(pa.table({"lang": pa.repeat(table["lang"][0], len(own)), "source": names.take(pa.array(own)), "part": pa.repeat(part, len(own)),
                             "item": items, "value": pa.array(values, pa.int64())}))

    for a in np.flatnonzero(tile == x):
        others = np.flatnonzero((tile == y) & (np.arange(len(names)) != a))
        if len(others):
            add("pair", np.full(len(others), a), names.take(pa.array(others)), forest.price(a, others, total))
    if x == y:
        p, q = shares(n, total[source]), shares(n_all, sources["total_all"][0].as_py())
        held = pa.table({"source": source, "value": surprise(p, q), "term": rows["term"].cast(pa.binary()), "at": np.arange(len(n))}).filter(pa.array(p > q))
        held = held.sort_by([("source", "ascending"), ("value", "descending"), ("term", "ascending")])
        source = held["source"].to_numpy()
        best = held.filter(pa.array(np.arange(len(source)) - np.searchsorted(source, source) < TOP_TERMS))
        add("term", best["source"].to_numpy(), rows["term"].take(best["at"]), best["value"].to_numpy())
    return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64() if c == "value" else pa.string()) for c in ("lang", "source", "part", "item", "value")})


def _tiles(tile: str, tiles: str) -> Column:
    """The ordered pairs of tiles in which a source of this tile is needed."""
    every, own = F.sequence(F.lit(0), F.col(tiles) - 1), F.col(tile)
    first = F.transform(every, lambda i: F.struct(own.alias("x"), i.alias("y")))
    return F.concat(first, F.transform(F.filter(every, lambda i: i != own), lambda i: F.struct(i.alias("x"), own.alias("y"))))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How far the word use of each source is from that of the other sources and of all its language.

    A term's share in a source is p = 1 + floor(10^9 (n + 1) / (N + V)), for n occurrences of N of V
    terms; only terms in at least LEAST_DOCS documents of the language count. Returns lang, source,
    part, item, value and rank. Part `pair` has every other source of the language with the sum of
    (p - q)^2 / q over all terms, each rounded down, q being the other's share. Part `term` has the
    TOP_TERMS terms that the source uses more than its language does, q being the language's share.
    Equal values go to the smaller item.

    Null languages, sources and texts are empty ones. Every row of `docs` is a document, repeated ones
    too; other columns aren't read. A language without terms has pairs with the value 0.

    Terms are dealt into blocks, so a task holds a part of the vocabulary and at most two tiles of
    sources; sums over blocks give the result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    everywhere = Window.partitionBy("lang", "term")  # a row for each source at most
    kept = (count_terms(docs).withColumn("n_all", F.sum("n").over(everywhere)).withColumn("docs", F.sum("docs").over(everywhere))
            .where(F.col("docs") >= LEAST_DOCS).drop("docs").checkpoint())
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang", "term").agg(F.first("n_all").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total_all"))
    groups = docs.select("lang", "source").distinct().checkpoint()
    langs = (groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).join(terms, "lang", "left").fillna(0)
             .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK), F.lit(1)).cast("int")).checkpoint())
    tile = F.pmod(F.xxhash64("source"), "tiles").cast("int").alias("tile")
    # A language may have most of the rows, so its one row of `langs` is repeated for each salt.
    salt = F.pmod(F.xxhash64("term"), F.lit(SALTS)).alias("salt")
    salted = langs.select("lang", "tiles", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    none = F.lit(0).cast("long")
    counts = (kept.select("*", salt).join(salted, ["lang", "salt"])
              .select("lang", "source", "term", "n", "n_all", none.alias("size"), none.alias("total"), none.alias("total_all"), tile, "tiles",
                      F.pmod(F.xxhash64("term", F.lit(1)), "blocks").cast("int").alias("block")))
    sizes = counts.groupBy("lang", "block").agg(F.count_distinct("term").alias("size"))
    sources = (groups.join(words, ["lang", "source"], "left").fillna(0).join(langs, "lang")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sizes, ["lang", "block"], "left").fillna(0, "size")
               .select("lang", "source", F.lit(None).cast("string").alias("term"), none.alias("n"), none.alias("n_all"), "size",
                       (F.col("total") + F.col("terms")).alias("total"), (F.col("total_all") + F.col("terms")).alias("total_all"), tile, "tiles", "block"))
    dealt = sources.unionByName(counts).select("*", F.inline(_tiles("tile", "tiles"))).drop("tiles")
    found = (dealt.groupBy("lang", "block", "x", "y").applyInArrow(_compare, "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).checkpoint())
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").withColumn("rank", F.row_number().over(order))
    best = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(best)


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """The word use of every source of documents against the others of its language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
