"""Vectors of a table as rows of whole numbers, for the operators that need exact sums."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers up to here are exact in double precision.
EXACT = 2**53


def is_complete(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def largest_component(vector: Column) -> Column:
    """Greatest absolute component of a vector; 0 if it is empty."""
    return F.coalesce(F.greatest(F.array_max(vector), -F.array_min(vector)), F.lit(0)).cast("double")


def scaled(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def whole_numbers(rows: DataFrame, column: str, scale: float, width: int) -> np.ndarray:
    """The scaled vectors of a few rows, brought to the driver in their order."""
    found = [r[0] for r in rows.select(F.col(column).cast("array<double>")).collect()]
    return scaled(pa.array(found, pa.list_(pa.float64())), scale, width)
