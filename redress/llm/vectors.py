"""Dense matrices from Arrow columns of number lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def width(vectors: DataFrame, vector: str) -> int:
    """Components of the longest vector, at least one; shorter ones are filled up with zeros."""
    return max(vectors.agg(F.max(F.size(vector))).first()[0] or 0, 1)


def matrix(column: pa.ChunkedArray | pa.Array, columns: int) -> np.ndarray:
    """A row of doubles for each list in ``column``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), columns))
    out[np.arange(columns) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def unpacked(column: pa.ChunkedArray, columns: int) -> np.ndarray:
    """The matrix behind ``packed``."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, columns)
