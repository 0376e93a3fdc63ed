"""Embedding tables: which rows count, and their vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has no NULL or non-finite entry, and the length of their vectors.

    Vectors of any length but the most common one (of equally common ones, the longest) are left
    out, as entries are missing or surplus there. An empty table has length 0.
    """
    whole = table.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return whole.where(F.size(vector) == length), length


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of lists of one length, as a matrix of doubles with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)


def norms(matrix: np.ndarray) -> np.ndarray:
    """Euclidean length of each row, also where squares would leave the range of doubles."""
    peak = np.abs(matrix).max(axis=1, initial=0)
    scale = np.where(peak > 0, peak, 1)
    return peak * np.sqrt(((matrix / scale[:, None]) ** 2).sum(axis=1))
