"""Benchmark passages in documents: one Aho-Corasick automaton over the words of all test items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.shingles import run_hashes
from gamepulse.llm.text import flat, pieces, runs

#: So many consecutive words of an item are a window.
WINDOW = 10
#: Bytes of item text in one automaton. Larger benchmarks make several, and a task holds one at a time.
PART_BYTES = 1 << 20
#: Benchmarks are small; larger tables than this are refused, as every executor holds the items.
MOST_BYTES = 1 << 28
#: Words are runs of digits, ASCII letters and non-ASCII bytes.
LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class Automaton:
    """Finds the windows of some items in sequences of word hashes.

    Each different word of the items is one character, any other word is the character 0. So a
    window is a short string, and a text has as many characters as words.
    """

    def __init__(self, texts: pa.Array, window: int):
        data, offsets = flat(texts)
        first, last, bounds = runs(data, offsets, LETTERS)
        hashes = run_hashes(data, first, last)
        self.words = np.unique(hashes)
        sequence, windows = self._characters(hashes), {}
        for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            for i in range(a, max(b - window, a) + 1 if b > a else a):
                windows.setdefault(sequence[i:min(i + window, b)], set()).add(item)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.items = np.array([i for found in windows.values() for i in sorted(found)], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum([len(found) for found in windows.values()], dtype=np.int64)])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, text in enumerate(windows):
            self.automaton.add_word(text, number)
        self.automaton.make_automaton()

    def _characters(self, hashes: np.ndarray) -> str:
        at = np.searchsorted(self.words, hashes)
        known = self.words[np.minimum(at, len(self.words) - 1)] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        codes = np.where(known, at + 1, 0)
        codes[codes >= 0xD800] += 0x800  # these numbers are no characters
        return codes.astype("<u4").tobytes().decode("utf-32-le")

    def find(self, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word lies in a window, and the different pairs of document and item that share one."""
        hit, none = np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        if not len(self.lengths) or not len(hashes):
            return hit, none, none
        found = np.fromiter((x for match in self.automaton.iter(self._characters(hashes)) for x in match), np.int64).reshape(-1, 2)
        last, number = found.T
        first = last - self.lengths[number] + 1
        within = owner[first] == owner[last]  # the texts of a piece follow each other without a gap
        first, last, number = first[within], last[within], number[within]
        change = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(last + 1, minlength=len(hashes) + 1)
        sizes = self.bounds[number + 1] - self.bounds[number]
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[number] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.unique(np.stack([np.repeat(owner[first], sizes), self.items[at]]), axis=1)
        return np.cumsum(change[:-1]) > 0, *pairs


@lru_cache(maxsize=1)
def _automaton(texts, part: int, window: int) -> Automaton:
    """The automaton of a part of the items; a Python worker keeps the last one for its next task."""
    return Automaton(texts.value[part], window)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """All rows and columns of `docs` with `n_words`, `n_hit`, `items` and `passages`.

    A word is hit if it lies in an occurrence of `window` consecutive words of an item, or of the
    whole of a shorter item. `items` has the ids of the items found, each once; `passages` the
    stretches of hit words, as `start` and `end` in characters of the text as it stands there.

    Case of A-Z, punctuation and white space make no difference. Null, empty and blank texts have no
    words. Items without words or with a null id are never found, and repeated ones count once. Input
    columns with the names of added ones are replaced.
    """
    spark, added = docs.sparkSession, ("n_words", "n_hit", "items", "passages")
    items = items.where(F.col(item).isNotNull() & (F.octet_length(item_text) > 0)).select(F.col(item).alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MOST_BYTES:
        raise ValueError(f"{size} bytes of benchmark text; run parts of up to {MOST_BYTES} bytes one by one")
    held = items.orderBy("id", "text").toArrow()
    ids, texts = held["id"].combine_chunks(), held["text"].combine_chunks()
    part = flat(texts)[1][:-1] // PART_BYTES
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(texts))
    shared = spark.sparkContext.broadcast([texts.slice(a, b - a) for a, b in zip(edges, edges[1:])])
    id_type = items.schema["id"].dataType
    schema = T.StructType([*docs.drop(*added).schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("items", T.ArrayType(id_type)),
                           T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, end, data, offsets in pieces(batch[text]):
                first, last, bounds = runs(data, offsets, LETTERS)
                owner = np.repeat(np.arange(end - row), np.diff(bounds))
                found.append([row, end, data, offsets, first, last, bounds, owner, run_hashes(data, first, last), np.zeros(len(first), bool), []])
            for number, start in enumerate(edges[:-1]):
                automaton = _automaton(shared, number, window)
                for *_, owner, hashes, hit, pairs in found:
                    more, doc, at = automaton.find(hashes, owner)
                    hit |= more
                    pairs.append((doc, at + start))
            for row, end, data, offsets, first, last, bounds, owner, _, hit, pairs in found:
                doc, at = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
                named = pa.table({"doc": doc, "id": ids.take(pa.array(at))}).group_by(["doc", "id"]).aggregate([]).sort_by([("doc", "ascending"), ("id", "ascending")])
                per_doc = np.searchsorted(named["doc"].to_numpy(), np.arange(end - row + 1)).astype(np.int32)
                # A passage begins where a hit word follows another document or a word that isn't hit.
                fresh, over = hit.copy(), hit.copy()
                same = owner[1:] == owner[:-1]
                fresh[1:] &= ~(hit[:-1] & same)
                over[:-1] &= ~(hit[1:] & same)
                place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes to characters
                base = place[offsets[:-1]][owner[fresh]]
                spans = pa.StructArray.from_arrays([pa.array(place[first[fresh]] - base), pa.array(place[last[over]] - base)], ["start", "end"])
                per_span = np.searchsorted(owner[fresh], np.arange(end - row + 1)).astype(np.int32)
                hits = np.bincount(owner[hit], minlength=end - row)
                own = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [*(own[c] for c in schema.names[:-4]), pa.array(np.diff(bounds)), pa.array(hits),
                     pa.ListArray.from_arrays(pa.array(per_doc), named["id"].combine_chunks()), pa.ListArray.from_arrays(pa.array(per_span), spans)],
                    names=schema.names)

    # A replaced column may be the text itself, so all input columns reach the scan.
    return docs.mapInArrow(scan, schema)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (find_passages(docs.select("doc_id", "text"), items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "passages"))
