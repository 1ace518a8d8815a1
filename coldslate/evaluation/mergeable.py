"""User-defined Python metrics that scale to groups of any size.

A metric defines how to aggregate rows into a summary, merge two summaries and finalise one. Each
task pre-aggregates its partition, so input rows are never shuffled. The partial summaries of each
group are then merged by tree aggregation.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coldslate.runtime import write_scratch_table

Summary = TypeVar("Summary")

# Maximum number of summaries per group that a task merges.
FAN_IN = 64


class MergeableMetric(ABC, Generic[Summary]):
    """A metric whose summaries have a commutative and associative merge.

    A summary can be any picklable value. Methods may mutate their first summary argument in place.
    """

    inputs: Sequence[str] = ("click", "score")
    """Input columns passed to :meth:`add`."""

    results: str = "metric_value double"
    """DDL schema of the values returned by :meth:`finish`."""

    @abstractmethod
    def start(self) -> Summary:
        """Return an empty summary."""

    @abstractmethod
    def add(self, summary: Summary, *columns: np.ndarray) -> Summary:
        """Return the summary updated with a batch of its group's rows, one array per input."""

    @abstractmethod
    def merge(self, summary: Summary, other: Summary) -> Summary:
        """Merge two partial summaries and return the result."""

    @abstractmethod
    def finish(self, summary: Summary) -> tuple:
        """Compute the ``results`` from a group's fully merged summary."""


def compute_mergeable_metric(
    df: DataFrame, by: Sequence[str], metric: MergeableMetric, fan_in: int = FAN_IN
) -> DataFrame:
    """Compute the metric for each non-empty group, treating null as a regular key value in ``by``.

    If ``by`` is empty, all rows form one group. A task holds only one batch of rows in memory at a
    time, plus the summaries of that batch's groups.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    keys = [f"key_{i}" for i in range(len(by) + 1)]
    inputs = [f"input_{i}" for i in range(len(metric.inputs))]
    df = df.select(lit(0), *by, *metric.inputs).toDF(*keys, *inputs)
    schema = df.select(*keys, lit(None).cast("binary").alias("summary")).schema

    def add_batch(summary: Summary, batch: pa.RecordBatch) -> Summary:
        return metric.add(
            summary, *(batch[name].to_numpy(zero_copy_only=False) for name in inputs)
        )

    def merge_batch(summary: Summary, batch: pa.RecordBatch) -> Summary:
        return reduce(
            metric.merge, map(pickle.loads, batch["summary"].to_pylist()), summary
        )

    def aggregate(
        table: DataFrame, group_cols: list[str], step: Callable, out_schema: StructType
    ) -> DataFrame:
        aggregate_partition = partial(
            _aggregate_sorted_groups, group_cols, metric.start, step
        )
        return table.sortWithinPartitions(*group_cols).mapInArrow(
            aggregate_partition, out_schema
        )

    summaries = aggregate(df, keys, add_batch, schema).withColumn(
        "part", spark_partition_id()
    )
    summaries = write_scratch_table(
        summaries.select(*keys, "part", "summary"), "summaries"
    )
    num_parts = (summaries.agg(F.max("part")).first()[0] or 0) + 1
    merge_keys = [*keys, "part"]
    while num_parts > 1:
        num_parts = math.ceil(num_parts / fan_in)
        shuffled = summaries.withColumn("part", col("part") % num_parts).repartition(
            *merge_keys
        )
        summaries = aggregate(shuffled, merge_keys, merge_batch, shuffled.schema)

    result_schema = StructType.fromDDL(metric.results)

    @arrow_udf(result_schema)
    def finish(pickled: pa.Array) -> pa.Array:
        values = [
            tuple(metric.finish(pickle.loads(summary)))
            for summary in pickled.to_pylist()
        ]
        return pa.array(values, to_arrow_type(result_schema))

    results = summaries.select(*keys[1:], finish("summary").alias("results"))
    return results.select(*keys[1:], "results.*").toDF(*by, *result_schema.names)


def _aggregate_sorted_groups(
    keys: list[str], start: Callable, step: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a pickled ``summary`` per group of consecutive equal keys. Groups may span batches."""
    current_key, summary = None, start()
    for batch in filter(len, batches):
        key_rows = batch.select(keys)
        key_rows = pa.concat_batches(
            [key_rows[:1] if current_key is None else current_key, key_rows]
        )
        codes = [
            column.dictionary_encode("encode").indices for column in key_rows.columns
        ]
        boundaries = np.flatnonzero(np.diff(list(map(np.asarray, codes))).any(axis=0))
        completed, offset = [], 0
        for end in boundaries:
            completed.append(
                cloudpickle.dumps(step(summary, batch[offset:end]) if end else summary)
            )
            summary, offset = start(), end
        current_key = key_rows[-1:]
        summary = step(summary, batch[offset:])
        yield key_rows.take(boundaries).append_column(
            "summary", pa.array(completed, pa.binary())
        )
    if current_key is not None:
        yield current_key.append_column(
            "summary", pa.array([cloudpickle.dumps(summary)])
        )
