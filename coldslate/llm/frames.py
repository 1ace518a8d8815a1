"""DataFrame helpers shared by the corpus operators."""

import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    to_json,
    transform,
    xxhash64,
)

from coldslate.llm.arrays import iter_bounded_slices, value_sizes
from coldslate.operators.joins import join_table
from coldslate.runtime import task_count

# Bytes of text a task processes at once; intermediate arrays use tens of times as much memory.
TEXT_BYTES_PER_BATCH = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def sanitised_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def spare_name(label: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"{label}_{uuid.uuid4().int % 10**12}"


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns of a row, regardless of their types."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        hashable = (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )
        # Spark's hash skips nulls, so their positions must be hashed explicitly.
        null_marker = to_json(column) if "<" in dtype else column.isNull()
        hash_inputs += [null_marker, hashable]
    return xxhash64(lit(seed), *hash_inputs)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest :func:`row_hash` per ``key``, and all rows with a null key.

    Checks for duplicate keys first to avoid shuffling a table that has none.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_number_col = spare_name("place")
    window = Window.partitionBy(key).orderBy(row_hash(df))
    deduplicated_df = non_null_df.withColumn(
        row_number_col, row_number().over(window)
    ).filter(col(row_number_col) == 1)
    return deduplicated_df.drop(row_number_col).union(df.filter(col(key).isNull()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_col = spare_name("fields")
    df = df.withColumn(struct_col, struct)
    fields = {
        name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }
    return df.withColumns(fields).drop(struct_col)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per ``key``.

    The caller's columns get temporary names during the join to avoid colliding with internal ones.
    """
    lookup_cols = [name for name in lookup_df.columns if name != key]
    df = df.drop(*lookup_cols)
    temp_cols = [key if name == key else spare_name("own") for name in df.columns]
    salt_col = temp_cols[df.columns.index(salt_by)]
    joined_df = join_table(df.toDF(*temp_cols), lookup_df, [key], "left", salt_col)
    return joined_df.select(*temp_cols, *lookup_cols).toDF(*df.columns, *lookup_cols)


def map_values(
    column: Column, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel, created once per task, to size-bounded slices of a text or binary column."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for chunk in iter_bounded_slices(value_sizes(batch), TEXT_BYTES_PER_BATCH):
                yield kernel(batch[chunk])
        # Workers are reused across tasks, and a kernel's caches contain reference cycles.
        del kernel
        gc.collect()

    return apply_kernel(column)


def repartition_and_sort(
    df: DataFrame, key: str, *sort_cols: Column | str
) -> DataFrame:
    """Repartition by ``key`` across all cores and sort partitions by ``key`` and ``sort_cols``."""
    return df.repartition(task_count(df.sparkSession), key).sortWithinPartitions(
        key, *sort_cols
    )
