"""Helpers for fixed-length vectors stored as Spark arrays or NumPy matrix rows."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, split


def array_literal(values: Iterable[float], data_type: str) -> Column:
    """Build an array literal from a single string, since ``lit`` would make one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{data_type}>")


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision.

    The sum is unrolled because plain arithmetic supports codegen, whereas ``zip_with`` is interpreted.
    """
    terms = [f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(length)]
    return expr(" + ".join(terms) or "double(NULL)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
