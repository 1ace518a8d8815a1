"""Idempotent sink tables for micro-batches.

Each batch writes its own partition, named by batch id. A batch that Spark replays after a restart
overwrites its previous attempt, so every row is applied exactly once.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from coldslate.operators.ordering import first_per_group
from coldslate.sources.store import PartitionedTable

Merge = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table containing the rows of all batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.parts = PartitionedTable(spark, path, "batch", schema)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        self.parts.part(str(batch_id)).write(batch_df)

    def read(self) -> DataFrame:
        return self.parts.read()

    def stream(self) -> DataFrame:
        """Read the table as a stream. Rows of a replayed batch are emitted once per attempt."""
        table = self.parts
        return table.spark.readStream.schema(table.schema).parquet(
            f"{table.path}/*/v*/*.parquet"
        )


class KeyedTable:
    """A merge-on-read table with one row per key.

    Each batch writes only its changes. Every ``snapshot_every`` batches, a merged snapshot is also
    written. Reads start from the latest snapshot, so reads and writes stay fast as history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        snapshot_every: int = 32,
    ):
        storage_schema = f"{schema}, batch_id bigint"
        self.changes = PartitionedTable(
            spark, f"{path}/changes", "batch", storage_schema
        )
        self.snapshots = PartitionedTable(
            spark, f"{path}/snapshots", "batch", storage_schema
        )
        self.merge = merge
        self.snapshot_every = snapshot_every

    def add(self, batch_id: int, changes: DataFrame) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        self.changes.part(str(batch_id)).write(
            changes.withColumn("batch_id", batch_id_col)
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot = self.read(before=batch_id + 1)
            self.snapshots.part(str(batch_id)).write(
                snapshot.withColumn("batch_id", batch_id_col)
            )

    def read(self, before: float = inf) -> DataFrame:
        """Return the current table, or its state before the given batch id."""
        snapshot_ids = [
            batch_id
            for batch_id in map(int, self.snapshots.complete_parts())
            if batch_id < before
        ]
        latest_snapshot_id = max(snapshot_ids, default=-1)
        snapshot = self.snapshots.read(
            lambda batch_id: int(batch_id) == latest_snapshot_id
        )
        changes = self.changes.read(
            lambda batch_id: latest_snapshot_id < int(batch_id) < before
        )
        return self.merge(snapshot.union(changes)).drop("batch_id")


def upsert_merge(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: first_per_group(df, keys, [desc("batch_id")])


def additive_merge(keys: Sequence[str], value_col: str) -> Merge:
    """Return a merge function that sums ``value_col`` deltas per key and drops zero totals."""
    total = F.sum(value_col).alias(value_col)
    return lambda df: df.groupBy(*keys).agg(total).filter(col(value_col) != 0)
