"""Aggregation of the vector updates that many tasks compute for the same weight table rows.

Spark has no element-wise array aggregate. The input rows are already per-task partial sums; Spark
shuffles and sorts them by key for a streaming sum, so no key's rows have to fit in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldslate.functions.batches import list_sizes, to_lists
from coldslate.functions.hashing import random_bucket
from coldslate.operators.blocks import (
    Batches,
    from_blocks,
    regroup_by_partition,
    to_blocks,
)
from coldslate.operators.ordering import top_k
from coldslate.runtime import MAX_SHARD_TASKS, shard_task_count, task_count

# Above this many tasks, deltas are pre-aggregated in groups of tasks (tree aggregation).
DIRECT_TASKS = 256

# Per-task buffer size for map-side aggregation of deltas, and the rows summed per batch.
HELD_BYTES = 96 * 2**20
SUM_BATCH_ROWS = 2048

# Maximum shards per sort task, so that the sort does not spill a second copy of their deltas.
SHARDS_PER_SORT = 4

# Candidate ids tried per logical partition, to find ids that Spark hashes into every bucket.
NUMBERS_PER_PART = 16


class Parts(NamedTuple):
    """An expression mapping a row's key to a logical partition id, and the number of buckets."""

    number: Column
    buckets: int

    @classmethod
    def of(cls, spark: SparkSession, keys: Sequence[str], shards: int) -> "Parts":
        """Create about one partition per shard, with ids that hash evenly across task buckets."""
        buckets = shard_task_count(spark, shards)
        candidates = spark.range(0, NUMBERS_PER_PART * shards, numPartitions=1)
        candidates = candidates.selectExpr(
            "int(id) AS part", f"pmod(hash(int(id)), {buckets}) AS bucket"
        )
        selected = top_k(
            candidates, ["bucket"], ["part"], -(-shards // buckets)
        ).collect()
        partition_ids = expr(
            f"array({', '.join(str(row.part) for row in sorted(selected))})"
        )
        return cls(partition_ids[random_bucket(len(selected), 0, *keys)], buckets)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per non-null key, adding arrays element-wise."""
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys)
    return _map_in_doubles(sorted_rows, partial(_sum_sorted, keys), rows.schema)


def apply_changes(
    state: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    saturation: float,
    shards: int = 1,
) -> DataFrame:
    """Update ``state`` with the deltas that shards computed on their local copies of its rows.

    ``deltas`` has the keys, a delta for each array column of ``state``, and ``uses``: how often
    the shard trained on the row. For a row with far fewer than ``saturation`` uses, deltas are
    small and are summed, as on a single machine. For a frequently used row, each delta is close
    to the full update, so they are averaged, as are those with null ``uses``. Always averaging
    would undertrain the long tail as shards are added; always summing would overshoot on hot keys.

    A task that ran several of the ``shards`` combines their deltas before the shuffle. With many
    tasks, an extra aggregation level prevents a single reducer from receiving one delta from
    every task for a hot key.
    """
    columns = state.columns

    def scale_deltas(totals: pa.RecordBatch) -> pa.RecordBatch:
        uses = np.asarray(totals["uses"])
        shard_counts = np.asarray(totals["shards"])
        factors = np.where(
            uses > 0,
            (uses / shard_counts + saturation) / (uses + saturation),
            1 / shard_counts,
        )
        scaled = [
            totals[name] if name in keys else _scale_vectors(totals[name], factors)
            for name in columns
        ]
        return pa.record_batch(scaled, columns)

    def merge_deltas(batches: Batches) -> Batches:
        return _sum_sorted(
            keys, map(scale_deltas, _sum_sorted([*keys, "is_change"], batches))
        )

    state_rows = state.selectExpr(
        *columns, "false AS is_change", "0D AS uses", "1D AS shards"
    )
    delta_rows = _subtotals(deltas.select(*columns, "uses"), keys, shards)
    rows = state_rows.union(delta_rows.selectExpr(*columns, "true", "uses", "shards"))
    num_sort_tasks = min(-(-shards // SHARDS_PER_SORT), MAX_SHARD_TASKS)
    needs_more_tasks = num_sort_tasks > task_count(rows.sparkSession)
    partitioned = (
        rows.repartition(num_sort_tasks, *keys)
        if needs_more_tasks
        else rows.repartition(*keys)
    )
    sorted_rows = partitioned.sortWithinPartitions(*keys, "is_change")
    return _map_in_doubles(sorted_rows, merge_deltas, rows.select(columns).schema)


def sum_changes(
    deltas: DataFrame, keys: Sequence[str], saturation: float, shards: int = 1
) -> DataFrame:
    """Sum deltas by key and add ``share``, the scale factor :func:`apply_changes` would use."""
    return _with_share(sum_by_key(_subtotals(deltas, keys, shards), keys), saturation)


def join_changes(
    state: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    saturation: float,
    shards: int,
    parts: Parts | None = None,
) -> DataFrame:
    """Full outer join ``state`` with :func:`sum_changes`, shuffling deltas as serialized blocks.

    Keys are hashed into roughly ``shards`` logical partitions. Each therefore holds about one
    shard's worth of deltas, and fits in memory if ``state`` has only the rows in use.
    If ``parts`` is given, ``state`` must have the partition id in a ``part`` column. It is not
    shuffled if it is stored with matching bucketing.
    """
    counted_deltas = deltas.withColumn("shards", lit(1.0))
    state_rows = state
    if parts is None:
        parts = Parts.of(state.sparkSession, keys, shards)
        state_rows = state.withColumn("part", parts.number)
    schema = StructType(
        [*state.schema, *counted_deltas.drop(*keys).schema]
    ).toNullable()
    delta_rows, keys, limit = (
        counted_deltas.withColumn("part", parts.number),
        ["part", *keys],
        HELD_BYTES,
    )
    delta_schema, output_schema = map(to_arrow_schema, (delta_rows.schema, schema))

    def pre_aggregate(batches: Batches) -> Batches:
        # Buffered blocks are never copied all at once, so the buffer can use twice the limit.
        for rows in regroup_by_partition(batches, "part", 2 * limit):
            yield from _sum_unsorted(keys, rows)

    def index_keys(rows: pa.Table, index_col: str) -> pa.Table:
        return rows.select(keys).append_column(index_col, [np.arange(len(rows))])

    def join_partition(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        if delta_batches := list(from_blocks(blocks, delta_schema)):
            delta_batches = _sum_unsorted(keys, pa.concat_batches(delta_batches))
        totals = pa.Table.from_batches(delta_batches, delta_schema)
        index_pairs = index_keys(rows, "old").join(
            index_keys(totals, "new"), keys, join_type="full outer", use_threads=False
        )
        tables = (
            rows.take(index_pairs["old"]),
            totals.take(index_pairs["new"]),
            index_pairs.select(keys),
        )
        columns = {name: table[name] for table in tables for name in table.column_names}
        return pa.table(columns).select(output_schema.names).cast(output_schema)

    delta_blocks = to_blocks(
        delta_rows, "part", pre_aggregate if parts.buckets < shards else iter
    )
    cogrouped = state_rows.groupBy("part").cogroup(
        delta_blocks.repartition(parts.buckets, "part").groupBy("part")
    )
    return _with_share(cogrouped.applyInArrow(join_partition, schema), saturation)


def _with_share(totals: DataFrame, saturation: float) -> DataFrame:
    share_expr = f"IF(uses > 0, (uses / shards + {saturation}) / (uses + {saturation}), 1 / shards)"
    return totals.withColumn("share", expr(share_expr)).drop("uses", "shards")


def _subtotals(deltas: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """Add a count of contributing ``shards`` to the deltas, pre-aggregating if there are many."""
    counted_deltas = deltas.withColumn("shards", lit(1.0))
    num_tasks = shard_task_count(deltas.sparkSession, shards)
    if num_tasks < shards:
        counted_deltas = counted_deltas.mapInArrow(
            partial(_sum_buffered, keys, HELD_BYTES), counted_deltas.schema
        )
    if num_tasks <= DIRECT_TASKS:
        return counted_deltas
    salted = counted_deltas.withColumn("group", spark_partition_id() % isqrt(num_tasks))
    return sum_by_key(salted, [*keys, "group"]).drop("group")


def _sum_buffered(keys: Sequence[str], limit: int, batches: Batches) -> Batches:
    """Buffer partial sums by key, flushing them once they exceed half of ``limit`` bytes."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) > limit:
            buffer = [pa.concat_batches(buffer)]
            buffer = list(_sum_unsorted(keys, *buffer))
            if sum(chunk.nbytes for chunk in buffer) > limit // 2:
                yield from buffer
                buffer = []
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield from _sum_unsorted(keys, *buffer)


def _sum_unsorted(keys: Sequence[str], rows: pa.RecordBatch) -> Batches:
    sort_indices = pc.sort_indices(rows, [(key, "ascending") for key in keys])
    wide_schema = _widen_list_types(rows.schema)
    starts = range(0, len(rows), SUM_BATCH_ROWS)
    sorted_batches = (
        rows.take(sort_indices[start : start + SUM_BATCH_ROWS]).cast(wide_schema)
        for start in starts
    )
    return (summed.cast(rows.schema) for summed in _sum_sorted(keys, sorted_batches))


def _widen_list_types(schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        (
            field.with_type(pa.list_(pa.float64()))
            if pa.types.is_list(field.type)
            else field
        )
        for field in schema
    )


def _map_in_doubles(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply ``func`` to float64 arrays, downcasting last so batch boundaries cannot affect sums."""
    wide_schema = _widen_list_types(to_arrow_schema(rows.schema))
    output_schema = to_arrow_schema(schema)

    def map_batches(batches: Batches) -> Batches:
        return (
            result.cast(output_schema)
            for result in func(batch.cast(wide_schema) for batch in batches)
        )

    return rows.mapInArrow(map_batches, schema)


def _scale_vectors(vectors: pa.Array, factors: np.ndarray) -> pa.Array:
    sizes = list_sizes(vectors)
    return to_lists(np.repeat(factors, sizes) * vectors.flatten(), sizes)


def _sum_sorted(keys: Sequence[str], batches: Batches) -> Batches:
    """Sum consecutive rows with equal keys. A batch's last run may continue in the next batch."""
    carryover = []
    for batch in filter(len, batches):
        summed = _sum_runs(pa.concat_batches([*carryover, batch]), keys)
        yield summed[:-1]
        carryover = [summed[-1:]]
    yield from carryover


def _sum_runs(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Sum consecutive rows with equal keys within one batch, treating null scalars as 0."""
    is_run_start = np.arange(len(batch)) == 0
    for key in keys:
        is_run_start[1:] |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    run_ids = np.cumsum(is_run_start) - 1

    def aggregate_column(name: str) -> pa.Array:
        column = batch[name]
        if name in keys:
            return column.filter(is_run_start)
        if not pa.types.is_list(column.type):
            return pa.array(np.bincount(run_ids, column.fill_null(0)))
        sizes = list_sizes(column)
        offsets = np.cumsum(sizes[is_run_start])[run_ids] - np.cumsum(sizes)
        output_indices = np.arange(sizes.sum()) + np.repeat(offsets, sizes)
        return to_lists(
            np.bincount(output_indices, column.flatten()), sizes[is_run_start]
        )

    names = batch.schema.names
    return pa.record_batch([aggregate_column(name) for name in names], names).cast(
        batch.schema
    )
