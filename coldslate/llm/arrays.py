"""NumPy and Arrow helpers shared by the corpus operators on the executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(HASH_BASE, -1, 2**64)


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``sizes[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized elements get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return np.asarray(pc.binary_length(values).fill_null(0))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split the buffer of ``data`` into consecutive binary values with the given byte lengths."""
    offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data_buffer])


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a single binary value."""
    return from_bytes(matrix, np.full(len(matrix), matrix.shape[1] * matrix.itemsize))


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays."""
    return [np.asarray(batch[name]) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no group spans batches. Each group must fit in memory."""
    pending = []
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
