"""Run vectorized kernels on batches of rows, with vectors looked up by token.

Joining a vector to every token would shuffle hundreds of bytes per click. Instead, each task
receives its rows and one copy of each vector they reference. The strategy depends on table size:

* Tables whose measured size is within ``spark.coldslate.broadcastBytes`` are broadcast, and the
  rows are not shuffled.
* Tables up to 32 times that size are written to the shared folder, if it is mounted, and each task
  fetches the vectors it needs. This also avoids shuffling the rows. See :mod:`.shared_table`.
* All other tables stay distributed. Rows are split into blocks, each block's distinct tokens are
  joined to the tables, and the block is cogrouped with the matching entries. Even a hot token adds
  only one row per block.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    expr,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from coldslate.functions.batches import ArrowColumn, to_matrix
from coldslate.operators.blocks import (
    repartition_in_blocks,
    should_pack_blocks,
    iter_partitions,
)
from coldslate.operators.frames import union_with_label
from coldslate.operators.joins import broadcast_limit
from coldslate.operators.shared_table import SharedTable, sharing_limit
from coldslate.runtime import (
    TemporaryFolder,
    scratch_folder,
    write_scratch_table,
    shard_task_count,
    task_count,
)

BLOCK_ROWS = 4096

# Column holding the hashes of the tokens that a row looks up in a shared table.
NEEDED_HASHES_COLUMN = "needed_hashes"


class Lookup(NamedTuple):
    """A table with one ``vector`` per ``token``, and the array column of tokens to look up."""

    table: DataFrame
    width: int
    tokens: Column
    size: int | None = None
    """Table size in bytes, if known, to avoid measuring it again."""

    def measured(self) -> "Lookup":
        """Return a copy with ``size`` set, for loops that update the vectors but not the tokens."""
        return self._replace(size=_estimate_total_bytes([self]))


class VectorSlice(NamedTuple):
    """A task's slice of a vector table."""

    tokens: pa.Array
    matrix: np.ndarray

    def locate(self, tokens: ArrowColumn) -> np.ndarray:
        """Return the matrix row index of each token, or -1 if it has no vector."""
        return np.asarray(pc.index_in(tokens, self.tokens).fill_null(-1)).astype(
            np.intp
        )


Kernel = Callable[[pa.Table, Mapping[str, VectorSlice]], pa.Table]
BatchSplitter = Callable[[pa.Table], Iterable[pa.Table]]


def map_with_vectors(
    rows: DataFrame,
    lookups: Mapping[str, Lookup],
    kernel: Kernel,
    schema: StructType,
    splitter: BatchSplitter | None = None,
) -> DataFrame:
    """Apply ``kernel`` to batches of rows, with no guarantee of which rows share a batch.

    ``splitter`` subdivides each batch, for kernels with high memory usage per row.
    """
    spark = rows.sparkSession
    total_bytes = _estimate_total_bytes(lookups.values())
    runner = _Runner.of(lookups, kernel, schema)._replace(cut=splitter)
    if total_bytes > broadcast_limit(spark):
        if total_bytes > sharing_limit(spark):
            shards = task_count(spark)
            keys = ["shard", "origin", "block"]
            return _cogroup(
                _assign_blocks_to_shards(rows, shards), keys, shards, lookups, runner
            )
        with_hashes, table = _write_shared_table(
            rows, lookups, scratch_folder(spark, "vectors")
        )
        return with_hashes.mapInArrow(
            lambda batches: table.map_blocks(
                batches, [NEEDED_HASHES_COLUMN], BLOCK_ROWS, runner.run_fetched
            ),
            schema,
        )
    broadcast = _broadcast(lookups)

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = runner.split(broadcast.value)
        for batch in batches:
            for result in runner.run_parts(pa.table(batch), vectors):
                yield from result.to_batches()

    return rows.mapInArrow(run_batches, schema)


def add_with_vectors(
    rows: DataFrame,
    lookups: Mapping[str, Lookup],
    kernel: Kernel,
    added_schema: StructType,
    drop: Collection[str] = (),
) -> DataFrame:
    """Append the columns computed by ``kernel``, which must return one row per input row.

    Columns in ``drop`` are passed to the kernel but omitted from the output.
    """
    fields = [field for field in rows.schema if field.name not in drop]
    names = [field.name for field in fields]

    def append_columns(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        result = kernel(batch, vectors)
        return pa.table(
            batch.select(names).columns + result.columns, names + result.column_names
        )

    return map_with_vectors(
        rows, lookups, append_columns, StructType(fields + added_schema.fields)
    )


@contextmanager
def apply_to_shards(
    rows: DataFrame,
    shards: int,
    lookups: Mapping[str, Lookup],
    kernel: Kernel,
    schema: StructType,
) -> Iterator[DataFrame]:
    """Apply ``kernel`` once per zero-based ``shard``, passing it all of that shard's rows.

    The caller must choose enough shards for each to fit in memory, and materialize any results it
    needs inside the ``with`` block. The tasks' copy of the lookup tables is released on exit, so
    copies do not accumulate in a loop.
    """
    spark = rows.sparkSession
    total_bytes = _estimate_total_bytes(lookups.values())
    runner = _Runner.of(lookups, kernel, schema)
    num_tasks = shard_task_count(spark, shards)
    is_packed = should_pack_blocks(shards)
    sharded = (
        repartition_in_blocks(rows, "shard", num_tasks)
        if is_packed
        else rows.repartitionById(num_tasks, "shard")
    )

    def map_shards(df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_partitions(batches, "shard"):
                yield from func(shard).to_batches()

        if is_packed:
            return df.mapInArrow(process_partition, schema)
        return df.groupBy("shard").applyInArrow(func, schema)

    if total_bytes <= broadcast_limit(spark):
        broadcast = _broadcast(lookups)
        try:
            yield map_shards(
                sharded, lambda shard: runner.run(shard, runner.split(broadcast.value))
            )
        finally:
            broadcast.destroy()
    elif total_bytes <= sharing_limit(spark):
        with TemporaryFolder(spark, "vectors") as folder:
            sharded, table = _write_shared_table(
                sharded, lookups, f"{folder.path}/table"
            )
            yield map_shards(
                sharded,
                lambda shard: runner.run_fetched(
                    shard, table.fetch(shard, [NEEDED_HASHES_COLUMN])
                ),
            )
    else:
        yield _cogroup(rows, ["shard"], num_tasks, lookups, runner)


class _Runner(NamedTuple):
    """Runs a kernel within a task. The lookup tables arrive unioned, labelled by ``lookup``."""

    kernel: Kernel
    widths: Mapping[str, int]
    schema: StructType
    cut: BatchSplitter | None = None

    @classmethod
    def of(
        cls, lookups: Mapping[str, Lookup], kernel: Kernel, schema: StructType
    ) -> "_Runner":
        return cls(
            kernel, {name: lookup.width for name, lookup in lookups.items()}, schema
        )

    def split(self, entries: pa.Table) -> dict[str, VectorSlice]:
        vectors = {}
        for name, width in self.widths.items():
            table = entries.filter(pc.equal(entries["lookup"], name))
            vectors[name] = VectorSlice(
                table["token"].combine_chunks(), to_matrix(table["vector"], width)
            )
        return vectors

    def run(self, rows: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        return pa.concat_tables(self.run_parts(rows, vectors))

    def run_parts(
        self, rows: pa.Table, vectors: Mapping[str, VectorSlice]
    ) -> Iterator[pa.Table]:
        for batch in self.cut(rows) if self.cut and len(rows) else [rows]:
            result = self.kernel(batch, vectors)
            yield result.select(self.schema.names).cast(to_arrow_schema(self.schema))

    def run_fetched(self, rows: pa.Table, entries: pa.Table) -> pa.Table:
        return self.run(rows.drop_columns(NEEDED_HASHES_COLUMN), self.split(entries))


def _union_lookups(lookups: Mapping[str, Lookup]) -> DataFrame:
    tables = {
        name: lookup.table.select("token", "vector") for name, lookup in lookups.items()
    }
    return union_with_label(tables, "lookup")


def _estimate_total_bytes(lookups: Collection[Lookup]) -> int:
    """Return an upper bound on the tables' combined size in Arrow format, in bytes."""
    if all(lookup.size is not None for lookup in lookups):
        return sum(lookup.size for lookup in lookups)
    row_sizes = [
        lookup.table.selectExpr(
            f"octet_length(string(token)) + {32 + 8 * lookup.width} AS size"
        )
        for lookup in lookups
    ]
    return (
        reduce(DataFrame.union, row_sizes)
        .selectExpr("coalesce(sum(size), 0)")
        .first()[0]
    )


def _broadcast(lookups: Mapping[str, Lookup]) -> Broadcast:
    lookup_df = _union_lookups(lookups)
    return lookup_df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())


def _write_shared_table(
    rows: DataFrame, lookups: Mapping[str, Lookup], folder: str
) -> tuple[DataFrame, SharedTable]:
    """Write the lookup tables to a new ``folder`` as one shared table.

    Returns the rows with ``NEEDED_HASHES_COLUMN`` added, and the shared table.
    """
    lookup_df = _union_lookups(lookups)
    # Cast to the stored token type, since equal values of different types hash differently.
    token_array_type = ArrayType(lookup_df.schema["token"].dataType)
    token_arrays = [lookup.tokens.cast(token_array_type) for lookup in lookups.values()]
    tokens = concat(*(coalesce(token_array, array()) for token_array in token_arrays))
    with_hashes = rows.withColumn(
        NEEDED_HASHES_COLUMN, transform(tokens, lambda token: xxhash64(token))
    )
    return with_hashes, SharedTable.write(lookup_df, ["token"], folder)


def _assign_blocks_to_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Split each partition into contiguous blocks and assign them to shards round-robin."""
    # The low 33 bits of the id are the row index within the partition.
    block_expr = f"(monotonically_increasing_id() % {2**33}) DIV {BLOCK_ROWS} AS block"
    with_block_ids = rows.selectExpr("*", "spark_partition_id() AS origin", block_expr)
    sharded = with_block_ids.selectExpr(
        "*", f"int((origin + block) % {shards}) AS shard"
    )
    return write_scratch_table(sharded, "blocks")


def _cogroup(
    rows: DataFrame,
    keys: list[str],
    shards: int,
    lookups: Mapping[str, Lookup],
    runner: _Runner,
) -> DataFrame:
    """Partition by ``shard``, cogroup rows with their vectors, and run the kernel per group."""
    key_aliases = [f"{key} AS for_{key}" for key in keys]
    tokens = {
        name: rows.select(
            *map(expr, key_aliases), explode(lookup.tokens).alias("token")
        )
        for name, lookup in lookups.items()
    }
    lookup_df = _union_lookups(lookups).hint("merge")
    vectors = (
        union_with_label(tokens, "lookup")
        .distinct()
        .join(lookup_df, ["lookup", "token"])
    )
    grouped = vectors.repartitionById(shards, "for_shard").groupBy(
        [f"for_{key}" for key in keys]
    )
    cogrouped = rows.repartitionById(shards, "shard").groupBy(keys).cogroup(grouped)
    return cogrouped.applyInArrow(
        lambda group_rows, entries: runner.run(group_rows, runner.split(entries)),
        runner.schema,
    )
