"""Hashes of words and of word shingles for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from gamepulse.llm.text import LOWER, SPACES, runs

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a shingle's hash; the others number the documents of a piece while they are sorted.
HASH_BITS = 48


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of the splitmix generator)."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, up to 2^exponent of them."""
    up, down = (np.full(1 << exponent, x, np.uint64) for x in (BASE, pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each stretch data[first:last], with A-Z in lower case."""
    up, down = _powers(max(22, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[last] - total[first]) * down[first])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and the len + 1 offsets between the documents."""
    first, last, bounds = runs(data, offsets, ~SPACES)
    return run_hashes(data, first, last), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles, ascending, and the offsets between the documents.

    A document with fewer words than `length` has its whole sequence as its one shingle, one
    without words has none.
    """
    n = np.diff(bounds)
    counts = np.where(n > 0, np.maximum(n - length + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[:-1], counts)
    padded = np.append(words, np.zeros(length, np.uint64))
    short = n[owner]
    total = np.zeros(len(owner), np.uint64)
    for i in range(length):
        word = padded[at + i] * np.uint64(2 * int(mix(np.array([i + 1], np.uint64))[0] >> np.uint64(2)) + 1)
        total += np.where(short > i, word, np.uint64(0)) if len(n) and n.min() < length else word
    keys = mix(total) >> np.uint64(64 - HASH_BITS)
    keys |= owner.astype(np.uint64) << np.uint64(HASH_BITS)  # an Arrow batch has far fewer documents than 2^16
    keys.sort()
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    keys = keys[fresh]
    ends = np.append(np.arange(1, len(n), dtype=np.uint64) << np.uint64(HASH_BITS), np.uint64(0xFFFFFFFFFFFFFFFF))
    bounds = np.concatenate([[0], np.searchsorted(keys, ends, "left")])
    bounds[-1] = len(keys)
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds
