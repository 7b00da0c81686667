"""Embedding columns as numbers that can be compared, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(column: Column) -> Column:
    """The vector in doubles; null if it is null or empty or holds a null or non-finite component."""
    vector = column.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)), vector)


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (of equally frequent ones the greatest); 0 without vectors."""
    lengths = vectors.filter(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all must have the same length and no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
