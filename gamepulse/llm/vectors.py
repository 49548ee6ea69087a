"""What the vector operators share: usable vectors, and their normalised form in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector: str) -> Column:
    """Whether a vector can be compared: not null or zero, all components finite, of the usual length.

    The usual length is the most frequent one of the table.
    """
    usual = (vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
             .orderBy(F.desc("count"), "length").first())
    v = F.col(vector)
    infinite = float("inf")
    good = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(v, lambda x: x != 0)
            & (F.size(v) == (usual[0] if usual else 0)))
    return F.coalesce(good, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix with rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.maximum(np.abs(rows).max(1, keepdims=True, initial=0), 1e-300)
    return (rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]).astype(kind)
