"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, size

from railtally.llm.batches import lists_to_matrix


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and finite. The result is never null."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        all_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def count_by_dimension(df: DataFrame, vector_col: str) -> dict[int, int]:
    """Count vectors by dimension. Each dimension is treated as a separate vector space."""
    return dict(sorted(df.groupBy(size(vector_col)).count().collect()))


def random_rotation(
    dimension: int, padded_dimension: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a matrix that zero-pads row vectors to ``padded_dimension`` and randomly rotates them."""
    q, r = np.linalg.qr(rng.normal(size=(padded_dimension, dimension)))
    return (q * np.sign(np.diag(r))).T


def rescale_rows(vectors: pa.Array) -> np.ndarray:
    """Convert to float64 and scale each row exactly, by a power of two, so squaring cannot overflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with L2-normalized rows."""
    matrix = rescale_rows(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
