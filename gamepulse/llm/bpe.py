"""Byte-level BPE encoding and decoding by batched merge rounds in numpy."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.text import pieces

#: How byte-level BPE cuts a text into words: contractions, letters, digits, other marks, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def gather_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches pool[start:start + length], one after another."""
    ends = np.cumsum(lengths)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class Vocabulary:
    """Tokens and merges of a tokenizer file, as flat arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        characters = byte_characters()
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.byte_ids[byte] = vocab[character]
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(WORDS)

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none fits: the ids and the word each belongs to.

        `owner` is ascending. A round merges, in every word at once, the pair of lowest rank,
        all its occurrences from left to right. Finished words leave the working arrays.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            same = owner[1:] == owner[:-1]
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.full(len(symbols), len(self.keys))  # the last of a word starts no pair
            rank[:-1][same & (self.keys[at] == keys)] = self.ranks[at][same & (self.keys[at] == keys)]
            heads = np.flatnonzero(np.concatenate([[True], ~same]))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(symbols))))
            finished = lowest == len(self.keys)
            done.append((symbols[finished], owner[finished]))
            symbols, owner, rank, lowest = (x[~finished] for x in (symbols, owner, rank, lowest))
            if not len(symbols):
                break
            hit = rank == lowest
            place = np.arange(len(hit))
            since = place - np.maximum.accumulate(np.where(hit, -1, place))  # length of the run of hits so far
            hit &= since % 2 == 1  # of overlapping pairs such as a-a-a the first counts
            symbols = np.where(hit, self.merged[np.minimum(rank, len(self.merged) - 1)], symbols)
            keep = np.concatenate([[True], ~hit[:-1]])
            symbols, owner = symbols[keep], owner[keep]
        ids, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*done, strict=True)) if done else (symbols, owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]


@lru_cache(maxsize=4)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


class Encoder:
    """Encodes texts, remembering the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.places = {f"\0{token}": i for i, token in enumerate(special)}  # no word is a NUL with text behind it
        self.pool = np.array(list(special.values()), np.int64)
        self.starts, self.lengths = np.arange(len(special)), np.ones(len(special), np.int64)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone, marked by a leading NUL."""
        words = self.vocabulary.words.findall
        if self.vocabulary.splitter is None or not any(token in text for token in self.vocabulary.special):
            return words(text)
        parts = self.vocabulary.splitter.split(text)
        return [w for i, part in enumerate(parts) for w in ([f"\0{part}"] if i % 2 else words(part))]

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words, all in the same merge rounds."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw], np.int64)
        ids, owner = self.vocabulary.merge(self.vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)],
                                           np.repeat(np.arange(len(raw)), lengths))
        counts = np.bincount(owner, minlength=len(raw))
        self.places.update(zip(words, range(len(self.starts), len(self.starts) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(counts) - counts])
        self.lengths = np.concatenate([self.lengths, counts])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the len + 1 offsets between the texts."""
        if len(self.places) > REMEMBERED:
            self.forget()
        words = [self.split(text) for text in texts]
        if new := {w for text in words for w in text}.difference(self.places):
            self.learn(list(new))
        n = np.array([len(text) for text in words], np.int64)
        at = np.fromiter((self.places[w] for text in words for w in text), np.int64, int(n.sum()))
        lengths = self.lengths[at]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n)])]
        return gather_runs(self.pool, self.starts[at], lengths), bounds


def read_definition(path: str) -> str:
    """The text of a tokenizer file, which is small and read once by the caller."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """All rows and columns with the token ids of each whole text; none for an empty or null one.

    `tokenizer` is the path of a byte-level BPE definition. Special tokens that occur in a text
    get their own id, none are added. An input column named as `ids` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    docs = docs.drop(ids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(definition.value))
        for batch in batches:
            for first, end, _, _ in pieces(batch[text]):
                part = batch.slice(first, end - first)
                found, bounds = encoder.encode(part[text].fill_null("").to_pylist())
                column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """All rows and columns with the text of each row's token ids, special tokens included.

    Bytes that are no UTF-8 become U+FFFD, null ids an empty text, and ids outside the
    vocabulary or null add nothing.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    docs = docs.drop(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                lists = part[ids]
                found = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                n = np.array([0 if x is None else x for x in pc.list_value_length(lists).to_pylist()], np.int64)
                valid = (found >= 0) & (found < vocabulary.size)
                known = np.where(valid, found, 0)
                lengths = vocabulary.lengths[known] * valid
                data = gather_runs(vocabulary.pool, vocabulary.starts[known], lengths).tobytes()
                bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n)])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text])

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens and digests of the ids and of the decoded text."""
    both = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, by default with the vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"),
                         tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
