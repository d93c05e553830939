"""Embedding columns: which vectors count, and their rows as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The rows with a usable vector, as ``id`` and ``vector`` (array of doubles)."""
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(is_usable(F.col("vector")))


def matrices(ids: np.ndarray, vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row positions and matrix of the vectors, by dimension."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    out = {}
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        out[int(size)] = rows, values[starts[rows][:, None] + np.arange(size)[None, :]]
    return out


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; scaled by their largest component first, so that no square overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
