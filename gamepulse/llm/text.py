"""Whole texts as flat byte arrays: the vectorised ground floor of the text operators.

Arrow hands a task its texts as one byte buffer with offsets. The helpers here keep that
layout, so that numpy works on many documents at once, and cut long batches into pieces of
bounded size; a document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one vectorised step works on; a longer document makes a piece of its own.
PIECE_BYTES = 4 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the len + 1 offsets between them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about `limit` bytes: first row, end row, bytes, offsets."""
    data, offsets = flat(texts)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def runs(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the bytes that `letters` marks: first byte, end, and the len + 1 offsets between the documents.

    Two documents may meet within a run of letters; each then has its own.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = letters[data]
    change = np.empty(len(data), bool)
    change[0], change[1:] = inside[0], inside[1:] != inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    start, end = change & inside, np.append(change[1:] & ~inside[1:], inside[-1])
    start[edges] |= inside[edges]
    cut = edges[edges > 0] - 1
    end[cut] |= inside[cut]
    first = np.flatnonzero(start)
    return first, np.flatnonzero(end) + 1, np.searchsorted(first, offsets)


def take_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The stretches data[first:last] as an array of texts."""
    bounds = np.concatenate([[0], np.cumsum(last - first)])
    at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], last - first)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets; 0 for an empty stretch."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def segment_reduce(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """Reduce the values between neighbouring offsets with a ufunc; `empty` for an empty stretch."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out


def add_columns(frame: DataFrame, text: str, added: T.StructType, compute) -> DataFrame:
    """All columns of the frame and those that `compute(bytes, offsets)` returns for its texts.

    An input column with the name of an added one is replaced.
    """
    frame = frame.drop(*added.fieldNames())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch[text]):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(x) for x in compute(data, offsets))],
                    names=[*part.schema.names, *added.fieldNames()])

    return frame.mapInArrow(rows, T.StructType([*frame.schema.fields, *added.fields]))
