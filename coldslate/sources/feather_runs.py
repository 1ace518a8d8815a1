"""Feather storage for run-length encoded tables, such as one user paired with many items.

Each run is a single row whose ``varying`` columns are arrays of equal length. The files contain one
row per array element, but use Arrow dictionaries and list views to reference the run's strings and
lists instead of copying them. Large values are therefore transferred and stored once per run.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType

from coldslate.functions.batches import list_sizes, to_lists
from coldslate.sources.feather import (
    open_dataset,
    without_views,
    write_feather,
    write_folder,
)
from coldslate.sources.store import FileFormat

# Approximate size of a record batch, excluding its first run, once a reader materialises every value.
BATCH_BYTES = 64 * 2**20

# Estimated overhead per value, on top of its characters or elements.
VALUE_BYTES = 16


def run_length_feather_format(varying: Sequence[str]) -> FileFormat:
    """Return a format that writes runs or flat rows and reads them back as flat rows."""
    return FileFormat(
        partial(write_runs, varying=varying), partial(read_runs, varying=varying)
    )


def write_runs(runs: DataFrame, path: str, varying: Sequence[str]) -> None:
    """Write one row per element of the ``varying`` arrays to a new directory at ``path``."""
    if not all(isinstance(runs.schema[name].dataType, ArrayType) for name in varying):
        write_feather(runs, path)
        return
    schema = pa.schema(
        (
            field.name,
            _stored_type(
                field.type.value_type if field.name in varying else field.type
            ),
        )
        for field in to_arrow_schema(runs.schema)
    )

    def split_into_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Iterator[pa.RecordBatch]]:
        # A file has one dictionary per column, so one file per batch keeps the dictionaries small.
        return (_decode_runs(batch, varying, schema) for batch in batches)

    write_folder(runs, path, schema, split_into_files, "lz4")


def read_runs(spark: SparkSession, path: str, varying: Sequence[str]) -> DataFrame:
    """Read a Feather directory, transferring rows from Arrow as runs and exploding them in Spark."""
    dataset = open_dataset(spark, path)
    run_schema = pa.schema(
        field.with_type(pa.list_(field.type)) if field.name in varying else field
        for field in dataset.schema
    )
    schema = from_arrow_schema(run_schema, prefer_timestamp_ntz=True)
    runs = dataset.read(schema, partial(_encode_runs, varying=varying))
    exploded_df = runs.select(
        *runs.drop(*varying).columns, inline(arrays_zip(*varying))
    )
    return exploded_df.select(*schema.names)


def _stored_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_string(dtype):
        return pa.dictionary(pa.int32(), dtype)
    return pa.list_view(dtype.value_field) if pa.types.is_list(dtype) else dtype


def _decode_runs(
    runs: pa.RecordBatch, varying: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Expand runs into flat rows, yielding batches that share the same dictionaries."""
    run_lengths = list_sizes(runs[varying[0]])
    if any((list_sizes(runs[name]) != run_lengths).any() for name in varying):
        raise ValueError(
            f"the arrays {', '.join(varying)} must be equally long in each row"
        )
    values = {}
    row_bytes = np.full(len(runs), VALUE_BYTES * len(schema))
    for field in schema:
        column = runs[field.name]
        if field.name in varying:
            column = column.flatten()
        elif pa.types.is_dictionary(field.type):
            row_bytes += np.asarray(pc.binary_length(column).fill_null(0))
        elif pa.types.is_list_view(field.type):
            row_bytes += 8 * list_sizes(column)
        is_string = pa.types.is_dictionary(field.type)
        values[field.name] = (
            column.cast(pa.string()).dictionary_encode() if is_string else column
        )

    offsets = np.concatenate([[0], np.cumsum(run_lengths)])
    _, batch_starts = np.unique(
        np.cumsum(run_lengths * row_bytes) // BATCH_BYTES, return_index=True
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(runs)]):
        run_indices = pa.array(
            np.repeat(np.arange(end - start), run_lengths[start:end])
        )
        columns = []
        for field in schema:
            if field.name in varying:
                columns.append(values[field.name][offsets[start] : offsets[end]])
            else:
                columns.append(
                    _repeat(values[field.name][start:end], run_indices, field.type)
                )
        yield pa.record_batch(columns, schema=schema)


def _repeat(column: pa.Array, run_indices: pa.Array, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_list_view(dtype):
        sizes = list_sizes(column)
        offsets = (np.cumsum(sizes) - sizes).astype(np.int32)
        null_mask = column.is_null()
        column = pa.ListViewArray.from_arrays(
            offsets, sizes, column.flatten(), dtype, mask=null_mask
        )
    return column.take(run_indices)


def _encode_runs(rows: pa.RecordBatch, varying: Sequence[str]) -> pa.RecordBatch:
    """Collapse consecutive rows that differ only in the ``varying`` columns into runs."""
    is_run_start = np.arange(len(rows)) == 0
    for column in rows.drop_columns(list(varying)).columns:
        is_run_start[1:] |= _may_differ(column)
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(rows))
    columns = []
    for name, column in zip(rows.column_names, rows.columns):
        columns.append(
            to_lists(column, run_lengths)
            if name in varying
            else column.take(run_starts)
        )
    return without_views(pa.record_batch(columns, rows.column_names))


def _may_differ(column: pa.Array) -> np.ndarray:
    """Return a mask over ``column[1:]`` that is false only where a value equals the previous one."""
    if pa.types.is_dictionary(column.type):
        return _may_differ(column.indices)
    if pa.types.is_list_view(column.type):
        return _may_differ(column.offsets) | _may_differ(pc.list_value_length(column))
    current, previous = column[1:], column[:-1]
    if not pa.types.is_integer(column.type):
        return np.ones(len(current), bool)
    null_mismatch = pc.xor(current.is_null(), previous.is_null())
    return np.asarray(pc.coalesce(pc.not_equal(current, previous), null_mismatch))
