"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector array<double>)`` of the rows whose vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where("id is not null and size(vector) > 0").where(F.forall("vector", finite))


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """A column of lists as a matrix; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out


def most_components(vectors: DataFrame) -> int:
    """The length of the longest vector (0 for an empty table)."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0
