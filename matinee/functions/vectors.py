"""Helpers for fixed-length vectors, stored as Spark array columns or NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns as a double, unrolled to enable Spark codegen.

    The expression raises an error if either vector's length differs from `size`.
    """
    dot_sql = " + ".join(
        f"CAST({left}[{i}] AS DOUBLE) * {right}[{i}]" for i in range(size)
    )
    size_mismatch = (F.array_size(left) != size) | (F.array_size(right) != size)
    size_error = F.raise_error(f"Every vector must have {size} factors.")
    return F.when(size_mismatch, size_error).otherwise(F.expr(dot_sql))


def is_nonzero_vector(vector: Column | str = "features") -> Column:
    """Check whether the vector is nonzero, which cosine similarity requires."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
