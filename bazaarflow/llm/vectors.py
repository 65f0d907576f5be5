"""Rows with usable vectors, and their vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and holds finite numbers only."""

    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))

    return rows.where(F.size(vector) > 0).where(F.forall(vector, finite))


def scaled_floor(vector: str, factor: int) -> Column:
    """Each entry times ``factor``, rounded down to a whole number."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * factor))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix; other lengths are an error."""
    size = len(column[0]) if len(column) else 0
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != size * len(column) or (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError("the vectors differ in length")
    return values.reshape(len(column), size)
