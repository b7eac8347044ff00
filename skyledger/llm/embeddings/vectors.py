"""Helpers for converting Arrow vectors to NumPy matrices and computing cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_VALUES_PER_BATCH = 1 << 18
_PRODUCTS_PER_GATHER = 32


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the vectors of each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, matrix(vectors.take(rows))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors and cast to float32, which is precise enough for candidate search."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[rows[i]]`` and ``right[columns[i]]`` for each i, in bounded batches.

    When a large enough fraction of all pairs is requested, one matrix multiplication is cheaper than gathering vectors.
    """
    if len(left) * len(right) <= _PRODUCTS_PER_GATHER * len(rows):
        return (left @ right.T)[rows, columns]
    products = np.empty(len(rows), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def paired_cosines(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair, indexed as in ``paired_dot_products``."""
    squared_norm_products = (left**2).sum(axis=1)[rows] * (right**2).sum(axis=1)[
        columns
    ]
    return paired_dot_products(left, rows, right, columns) / np.sqrt(
        squared_norm_products
    )


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between every row of ``left`` and every row of ``right``."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
