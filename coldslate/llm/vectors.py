"""Helpers for validating and sampling embeddings and processing them as NumPy matrices."""

from functools import reduce
from math import inf, nan
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, array_min, coalesce, lit

from coldslate.functions.batches import flatten, list_sizes
from coldslate.functions.hashing import random_order, random_share
from coldslate.llm.arrays import expand_ranges

NON_FINITE_VALUES = (nan, inf, -inf)


def is_finite(column: str) -> Column:
    """Check that a vector is non-null and contains only finite values."""
    # Unlike a lambda, array_contains supports codegen. It yields null if an element is null.
    checks = [
        array_contains(column, lit(value).cast("float")) for value in NON_FINITE_VALUES
    ]
    return coalesce(~reduce(or_, checks), lit(False))


def is_finite_nonzero(column: str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_nonzero = (array_max(column) > 0) | (array_min(column) < 0)
    return is_finite(column) & coalesce(is_nonzero, lit(False))


def sample_vectors(
    vectors: DataFrame, key: str, row_count: int, limit: int, seed: int
) -> pa.Table:
    """Sample about ``limit`` of ``row_count`` vectors (never more), in seeded random order."""
    sample = vectors.filter(random_share(seed, key) * row_count < limit)
    return sample.orderBy(random_order(seed, key)).limit(limit).toArrow()


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to matrix rows zero-padded to ``width``, in double precision by default."""
    values, row_indices = flatten(vectors)
    if len(values) == len(vectors) * width:
        return np.array(values, dtype).reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[row_indices, expand_ranges(0, list_sizes(vectors))] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that squaring cannot overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of the indexed row pairs. Equal rows give bitwise-identical results,
    which matrix multiplication does not guarantee."""
    products = np.empty(len(left_indices))
    chunk_size = max(1, 2**18 // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_indices[chunk]] * right[right_indices[chunk]]).sum(
            axis=1
        )
    return products
