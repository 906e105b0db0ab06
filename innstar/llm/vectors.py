"""Spark and NumPy helpers for embedding vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_usable(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite values."""
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
