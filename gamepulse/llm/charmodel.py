"""Modified Kneser-Ney models over character n-grams of a small folded alphabet.

Bytes fold into 2^bits symbols, so an n-gram is an integer below 2^(bits * order). That bound
holds for any corpus: counts are summed by Spark over all training text, and the finished
table still has a fixed size, which is why it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.text import SPACES, pieces


@dataclass(frozen=True)
class Alphabet:
    """How bytes fold into symbols, and how many of them make an n-gram."""

    symbols: tuple[int, ...]
    bits: int
    order: int

    @property
    def size(self) -> int:
        return 1 << self.bits

    @property
    def ngrams(self) -> int:
        """The number of possible n-grams: the bound of every table of this alphabet."""
        return 1 << self.bits * self.order

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, the n-gram that ends there; before a text's start stand spaces."""
        symbols = np.array(self.symbols, np.int32)[data]
        codes = symbols.copy()
        starts, ends = offsets[:-1], offsets[1:]
        for back in range(1, self.order):
            earlier = np.zeros_like(symbols)
            earlier[back:] = symbols[:-back]
            for i in range(back):
                at = starts + i
                earlier[at[at < ends]] = 0
            codes += earlier << self.bits * back
        return codes


def folded(order: int = 5) -> Alphabet:
    """32 symbols: letters without case, white space, four kinds of non-ASCII bytes, the rest."""
    def symbol(byte: int) -> int:
        if SPACES[byte]:
            return 0
        if chr(byte).isalpha() and byte < 128:
            return ord(chr(byte).lower()) - 96
        return 27 + byte % 4 if byte >= 128 else 31
    return Alphabet(tuple(map(symbol, range(256))), 5, order)


def cased(order: int = 4) -> Alphabet:
    """64 symbols: letters by case, white space, digits, stops, other marks, non-ASCII bytes."""
    def symbol(byte: int) -> int:
        if SPACES[byte]:
            return 0
        if byte >= 128:
            return 55 + byte % 6
        if chr(byte).isalpha():
            return byte - 64 if byte < 97 else byte - 70
        return 53 if chr(byte).isdigit() else 54 if byte in b".," else 61 + byte % 3
    return Alphabet(tuple(map(symbol, range(256))), 6, order)


def count_ngrams(texts: DataFrame, text: str, group: str, alphabet: Alphabet) -> DataFrame:
    """Occurrences of each n-gram in each group of texts: group (int), ngram, n.

    A task sends one row for each distinct n-gram of a piece of text; Spark sums them by key.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["grp"].to_numpy(zero_copy_only=False)
            for first, end, data, offsets in pieces(batch["txt"]):
                codes = alphabet.codes(data, offsets)
                owner = np.repeat(groups[first:end], np.diff(offsets))
                for g in np.unique(groups[first:end]):
                    ngrams, n = np.unique(codes[owner == g], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), g, np.int32)), pa.array(ngrams.astype(np.int32)), pa.array(n)],
                        names=["group", "ngram", "n"])

    counted = (texts.select(F.col(group).cast("int").alias("grp"), F.col(text).alias("txt"))
               .where("grp is not null and txt is not null")
               .mapInArrow(rows, "group int, ngram int, n long"))
    return counted.groupBy("group", "ngram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    return discounts_of(*(int((counts == i).sum()) for i in (1, 2, 3, 4)))


def discounts_of(*occurring: int) -> np.ndarray:
    """The discounts from how many n-grams occur once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1, n) for n in occurring)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, np.clip(1 - 2 * y * n2 / n1, 0.05, 1), np.clip(2 - 3 * y * n3 / n2, 0.05, 2),
                     np.clip(3 - 4 * y * n4 / n3, 0.05, 3)], np.float32)


def interpolate(counts: np.ndarray, lower: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """P(symbol | context) from dense counts (contexts x symbols) and the lower order's estimate."""
    cut = discount[np.minimum(counts, 3).astype(np.int8)]
    total = counts.sum(1, keepdims=True)
    seen = np.maximum(counts - cut, 0) + cut.sum(1, keepdims=True) * lower
    return np.where(total > 0, seen / np.maximum(total, 1), lower)


def backoff(ngrams: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """The estimate of order - 1 from continuation counts: in how many contexts an n-gram occurs."""
    levels = []
    for order in range(alphabet.order - 1, 0, -1):
        levels.append(np.bincount(ngrams & (1 << alphabet.bits * order) - 1,
                                  minlength=1 << alphabet.bits * order).astype(np.float32))
        ngrams = np.flatnonzero(levels[-1])
    estimate = np.full((1, alphabet.size), 1 / alphabet.size, np.float32)
    for counts in reversed(levels):
        counts = counts.reshape(-1, alphabet.size)
        lower = np.tile(estimate, (len(counts) // len(estimate), 1))
        estimate = interpolate(counts, lower, discounts(counts))
    return estimate


def log_probabilities(ngrams: np.ndarray, counts: list[np.ndarray], alphabet: Alphabet) -> Iterator[np.ndarray]:
    """For each first symbol, log P of all its n-grams by each column of counts.

    `ngrams` are sorted and distinct. All columns share the backoff estimate, which counts the
    n-grams of every column. One first symbol at a time keeps the dense arrays small.
    """
    lower = backoff(ngrams, alphabet)
    cuts = [discounts(c) for c in counts]
    width = alphabet.ngrams >> alphabet.bits
    for symbol in range(alphabet.size):
        lo, hi = np.searchsorted(ngrams, [symbol * width, (symbol + 1) * width])
        out = np.empty((len(counts), width), np.float32)
        for row, column, cut in zip(out, counts, cuts, strict=True):
            dense = np.zeros(width, np.float32)
            dense[ngrams[lo:hi] - symbol * width] = column[lo:hi]
            row[:] = np.log(interpolate(dense.reshape(-1, alphabet.size), lower, cut)).ravel()
        yield out


def gather(counts: DataFrame, groups: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The counts on the driver: sorted n-grams and a column for each group.

    At most Alphabet.ngrams rows for a group, whatever the size of the corpus.
    """
    table = counts.toArrow()
    group, ngram, n = (table[c].to_numpy() for c in ("group", "ngram", "n"))
    ngrams = np.unique(ngram).astype(np.int64)
    columns = [np.zeros(len(ngrams), np.float32) for _ in range(groups)]
    for g, column in enumerate(columns):
        column[np.searchsorted(ngrams, ngram[group == g])] = n[group == g]
    return ngrams, columns


class SharedTable:
    """A finished table on its way to the tasks, packed: most n-grams never occur and repeat their backoff.

    The long window finds those repeats, so a few megabytes are broadcast instead of the whole
    table. A Python worker unpacks it once.
    """

    def __init__(self, spark: SparkSession, table: np.ndarray):
        how = zstandard.ZstdCompressionParameters.from_level(3, window_log=27, enable_ldm=True)
        packed = zstandard.ZstdCompressor(compression_params=how).compress(table.tobytes())
        self.name, self.kind, self.shape = uuid4().hex, table.dtype.str, table.shape
        self.packed = spark.sparkContext.broadcast(packed)

    @property
    def value(self) -> np.ndarray:
        return _unpacked(self)

    def __hash__(self) -> int:
        return hash(self.name)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedTable) and other.name == self.name


@lru_cache(maxsize=1)
def _unpacked(table: SharedTable) -> np.ndarray:
    data = zstandard.ZstdDecompressor(max_window_size=1 << 27).decompress(table.packed.value)
    return np.frombuffer(data, table.kind).reshape(table.shape)
