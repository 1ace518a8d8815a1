"""Cluster utilities for shared scratch storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coldslate.session import free_shuffles_promptly

T = TypeVar("T")
V = TypeVar("V")

# Spark coalesces shuffle partitions under 1 MB, so less input per core than this leaves cores idle.
BYTES_PER_CORE = 2 * 2**20

# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 64 * 2**10

# Use one task per shard, up to max(cluster cores, MIN_SHARD_TASKS). Beyond that, tasks process
# multiple shards sequentially, exceeding SHARDS_PER_TASK only to stay within MAX_SHARD_TASKS.
MIN_SHARD_TASKS, MAX_SHARD_TASKS = 8, 100_000
SHARDS_PER_TASK = 32


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only local sessions may omit the setting; they fall back to a temporary directory. Also enables
    eager shuffle cleanup, since jobs that materialise results here no longer need shuffle files.
    """
    free_shuffles_promptly(spark)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coldslate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimiser
    accurate size statistics. Size estimates would otherwise multiply with every join in a loop.
    """
    return _store(rows, scratch_folder(rows.sparkSession, label), partition_by)


class TemporaryFolder:
    """A unique, newly created subdirectory of the shared directory, safe to delete after use."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = scratch_folder(spark, label)
        self._made = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._made.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._made)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def table(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Like :func:`write_scratch_table`, but readable only until this directory is removed."""
        return _store(rows, f"{self.path}/{uuid.uuid4().hex}", partition_by)

    def remove(self) -> None:
        self._system.delete(self._made, True)

    def remove_partition(self, column: str, number: int) -> None:
        """Delete the ``column=number`` partition of a table written to this directory."""
        self._system.delete(self._made.suffix(f"/{column}={number:d}"), True)


def _store(rows: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage: the larger of cores and shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def shard_task_count(spark: SparkSession, shards: int) -> int:
    """Return the task count for equal-cost shards, in full waves across the cluster's cores."""
    num_cores = max(spark.sparkContext.defaultParallelism, MIN_SHARD_TASKS)
    num_waves = -(-shards // (num_cores * SHARDS_PER_TASK))
    return min(shards, num_cores * num_waves, MAX_SHARD_TASKS)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` to use all cores.

    Spark sizes partitions by bytes, which leaves most cores idle when a small input needs
    heavy computation.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, skipping the shuffle if the input can already use all cores."""
    num_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_bytes >= BYTES_PER_CORE * num_cores:
        return rows
    # Use at least two partitions: with one, Spark skips later shuffles and runs in a single task.
    num_partitions = max(2, min(num_cores, num_bytes // MIN_TASK_BYTES))
    # Repeat the keys so Spark does not drop this shuffle after an upstream one on the same keys.
    return rows.repartition(num_partitions, *keys, *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[V], T], values: Iterable[V]
) -> list[T]:
    """Apply ``step`` to each value using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(step, value) for value in values))
