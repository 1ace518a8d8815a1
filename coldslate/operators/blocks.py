"""Shuffle rows as compressed columnar blocks.

Spark's shuffle pads every array element and compresses only repeated data, inflating tokens and
small floats several times over. Here each task encodes the rows of a logical partition (``part``)
as a block, and Spark shuffles the blocks. The encoding is lossless.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

Batches = Iterator[pa.RecordBatch]

# Bytes a task buffers before splitting the rows into blocks.
GATHERED_BYTES = 32 * 2**20

# Above this many partitions, blocks are too small to justify their header overhead.
MAX_PARTITIONS = 2048

# Number of buckets for buffered blocks, and their maximum decoded size as a multiple of the limit.
HELD_SLICES, MAX_EXPANSION = 16, 4


def should_pack_blocks(parts: int) -> bool:
    """Return whether block encoding is worthwhile for this number of partitions."""
    return 1 < parts <= MAX_PARTITIONS


def to_blocks(
    rows: DataFrame, part: str, combine: Callable[[Batches], Batches] = iter
) -> DataFrame:
    """Encode rows as ``(part, block)`` by ``part``, after an optional map-side ``combine``."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in _coalesce_batches(combine(batches)):
            for part_id, block in _split_into_blocks(batch, batch[part]):
                yield pa.record_batch(
                    {"part": pa.array([part_id], pa.int32()), "block": [block]}
                )

    return rows.mapInArrow(encode_batches, "part int, block binary")


def from_blocks(blocks: pa.Table | pa.RecordBatch, schema: pa.Schema) -> Batches:
    """Decode blocks produced by :func:`to_blocks` into record batches."""
    for block in blocks["block"]:
        yield from _decode_block(block.as_buffer(), schema)


def regroup_by_partition(batches: Batches, part: str, max_bytes: int) -> Batches:
    """Regroup a task's rows into large batches that colocate the rows of each partition.

    Rows are buffered as compressed blocks, so ``max_bytes`` fits several times as many, and decoded
    one bucket of partitions at a time. The buffer is flushed whenever it exceeds its size limit.
    """
    buckets = defaultdict(list)
    compressed_bytes = 0
    raw_bytes = 0

    def flush() -> Batches:
        while buckets:
            _, blocks = buckets.popitem()
            yield pa.concat_batches(
                [batch for block in blocks for batch in _decode_block(block, schema)]
            )

    for rows in _coalesce_batches(batches):
        schema, raw_bytes = rows.schema, raw_bytes + rows.nbytes
        for bucket_id, block in _split_into_blocks(
            rows, pa.array(np.asarray(rows[part]) % HELD_SLICES)
        ):
            buckets[bucket_id].append(block)
            compressed_bytes += len(block)
        if compressed_bytes > max_bytes or raw_bytes > max_bytes * MAX_EXPANSION:
            yield from flush()
            compressed_bytes = raw_bytes = 0
    yield from flush()


def repartition_in_blocks(rows: DataFrame, part: str, num_tasks: int) -> DataFrame:
    """Assign logical partitions to tasks round-robin, with each task's rows sorted by ``part``."""
    schema = to_arrow_schema(rows.schema)

    def decode_batches(batches: Batches) -> Batches:
        for blocks in batches:
            yield from from_blocks(blocks, schema)

    shuffled = (
        to_blocks(rows, part)
        .repartitionById(num_tasks, "part")
        .sortWithinPartitions("part")
    )
    return shuffled.mapInArrow(decode_batches, rows.schema)


def iter_partitions(batches: Batches, part: str) -> Iterator[pa.Table]:
    """Yield one table per logical partition from a task's :func:`repartition_in_blocks` output."""
    chunks = (
        chunk
        for rows in batches
        for chunk in map(rows.slice, *_find_runs(rows[part])[1:])
    )
    for _, group in groupby(chunks, lambda chunk: chunk[part][0].as_py()):
        yield pa.Table.from_batches(list(group))


def _find_runs(ascending: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(np.asarray(ascending), return_index=True, return_counts=True)


def _split_into_blocks(
    rows: pa.RecordBatch, part_ids: pa.Array
) -> Iterator[tuple[int, bytes]]:
    order = pc.sort_indices(part_ids)
    for part_id, start, size in zip(*_find_runs(part_ids.take(order))):
        yield part_id, _encode_block(rows.take(order.slice(start, size)))


def _decode_block(block: bytes | pa.Buffer, schema: pa.Schema) -> list[pa.RecordBatch]:
    return (
        pq.ParquetFile(pa.BufferReader(block))
        .read(use_threads=False)
        .cast(schema)
        .to_batches()
    )


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_block(rows: pa.RecordBatch) -> bytes:
    """Encode rows as Parquet. Vectors use byte stream split, as exponents and low bits repeat."""
    vector_columns, dictionary_columns = [], []
    for field in rows.schema:
        if pa.types.is_list(field.type):
            columns = (
                vector_columns
                if pa.types.is_floating(field.type.value_type)
                else dictionary_columns
            )
            columns.append(f"{field.name}.list.element")
        else:
            dictionary_columns.append(field.name)
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        use_byte_stream_split=vector_columns,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
