"""Conversions and reductions for the Arrow batches that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """A column of equally long lists as a read-only matrix with one row per list."""
    if (list_sizes(vectors) != width).any():
        raise ValueError(f"every vector must have {width} values")
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_matrix`."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def flatten(lists: ArrowColumn) -> tuple[ArrowColumn, np.ndarray]:
    """All elements of a list column, and the row that each of them came from."""
    return pc.list_flatten(lists), np.repeat(np.arange(len(lists)), list_sizes(lists))


def split_by_element_count(
    rows: pa.Table, column: str, limit: int
) -> Iterator[pa.Table]:
    """Consecutive slices whose lists, beyond the first, hold fewer than ``limit`` elements."""
    numbers = np.cumsum(list_sizes(rows[column])) // limit
    _, starts, sizes = np.unique(numbers, return_index=True, return_counts=True)
    return map(rows.slice, starts, sizes)


def positions_in_list(owners: np.ndarray) -> np.ndarray:
    """Each flattened element's position in its own list, from 0."""
    sizes = np.bincount(owners)
    return np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Cut ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def sum_rows(
    matrix: np.ndarray, picks: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """``size`` sums, with row ``picks[i]`` of ``matrix`` added to sum ``targets[i]``.

    Working one column at a time keeps memory proportional to the number of picks, so a very
    long history costs no more than its ids.
    """
    sums = np.empty((matrix.shape[1], size), matrix.dtype)
    for total, column in zip(sums, np.ascontiguousarray(matrix.T)):
        total[:] = np.bincount(targets, column.take(picks), size)
    return sums.T


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values that looks random."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
