"""Shuffle rows uniformly at random into shards of exact sizes, without a global sort.

Rows move from source partitions of known sizes to *cells*, which are ranges of slots in a shard.
In a uniform shuffle, the row counts sent from each partition to each cell form a multivariate
hypergeometric matrix. This allocation matrix is sampled first. Each partition is then permuted and
distributed according to its matrix row, and each cell permutes its rows (Gustedt, 2003).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from coldslate.functions.hashing import random_order
from coldslate.llm.arrays import columns, sizes_to_offsets, find_runs
from coldslate.llm.frames import row_hash, spare_name
from coldslate.runtime import checkpoint, repartition_across_cores

# Partition and cell sizes are sent to every task, so the number of each is capped.
MAX_PARTITIONS = 2**18

# A partition is skewed above this multiple of the mean size, which only duplicate rows can cause.
SKEW_FACTOR = 4


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 42, rows_per_part: int = 256
) -> DataFrame:
    """Add contiguous, zero-based ``shard`` and ``slot`` columns. Shard sizes differ by at most one.

    Every row gets a unique position, including rows with nulls. Duplicate texts and rows are spread
    like any others, however many there are. Positions depend on row content, ``seed`` and
    ``rows_per_part``, not on input order or partitioning, so task retries are deterministic.
    Empty input gives empty output, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if not 0 < shards <= MAX_PARTITIONS:
        raise ValueError(f"shards must be between 1 and {MAX_PARTITIONS}")
    # Above sqrt(row_count) partitions, the matrix would have more entries than the table has rows.
    row_count = df.count()
    num_partitions = max(
        1, min(MAX_PARTITIONS, math.isqrt(row_count), row_count // rows_per_part)
    )
    hash_col, source_col, rank_col, cell_col = map(
        spare_name, ("draw", "source", "rank", "cell")
    )
    hashed, sizes = assign_balanced_partitions(df, hash_col, num_partitions, seed)

    source_window = Window.partitionBy(source_col).orderBy(hash_col)
    hashed = hashed.withColumn(source_col, pmod(hash_col, num_partitions))
    ranked = hashed.withColumn(rank_col, row_number().over(source_window) - 1)
    assigned = ranked.withColumn(
        cell_col, _destination_cell(col(source_col), col(rank_col), sizes, shards, seed)
    )
    cell_window = Window.partitionBy(cell_col).orderBy(
        random_order(seed, source_col, rank_col), source_col, rank_col
    )
    slot = col(cell_col)["first_slot"] + row_number().over(cell_window) - 1
    sharded = assigned.withColumns({"shard": col(cell_col)["shard"], "slot": slot})
    return sharded.drop(hash_col, source_col, rank_col, cell_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_balanced_partitions(
    df: DataFrame, hash_col: str, num_partitions: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Add ``hash_col`` and count the rows in each partition (the hash modulo ``num_partitions``).

    Duplicate rows share a hash, so in skewed partitions they are salted to give each copy its own.
    """
    hashed = df.withColumn(hash_col, row_hash(df, seed))
    sizes = _count_partition_rows(hashed, hash_col, num_partitions)
    skew_threshold = SKEW_FACTOR * math.ceil(sizes.mean())
    if sizes.max() <= skew_threshold:
        return hashed, sizes
    is_skewed = pmod(hash_col, num_partitions).isin(
        np.flatnonzero(sizes > skew_threshold).tolist()
    )
    salted = _salt_duplicate_rows(
        hashed.filter(is_skewed).drop(hash_col), hash_col, skew_threshold, seed
    )
    sizes = np.where(sizes > skew_threshold, 0, sizes) + _count_partition_rows(
        salted, hash_col, num_partitions
    )
    return hashed.filter(~is_skewed).union(salted), sizes


def sample_allocation_row(
    partition_id: int, sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one partition sends to each cell.

    The partition range is repeatedly bisected, and a hypergeometric draw splits the cell capacities
    between the halves. Each draw is seeded by the range it splits, so all partitions compute rows
    of the same matrix without materialising it.
    """
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        first_half = draw_hypergeometric(capacities, int(sizes[low:middle].sum()), rng)
        if partition_id < middle:
            high, capacities = middle, first_half
        else:
            low, capacities = middle, capacities - first_half
    return capacities


def draw_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Binomial draws give a uniform subset of about that size; adding or removing uniformly chosen
    items makes it exact. Unlike NumPy's own sampler, this supports more than a billion items.
    """
    counts = rng.binomial(
        category_sizes, sample_size / max(int(category_sizes.sum()), 1)
    )
    surplus = int(counts.sum()) - sample_size
    cumulative_counts = np.cumsum(counts if surplus > 0 else category_sizes - counts)
    indices = rng.choice(int(cumulative_counts[-1]), abs(surplus), replace=False)
    adjustments = np.bincount(
        np.searchsorted(cumulative_counts, indices, "right"),
        minlength=len(category_sizes),
    )
    return counts - np.sign(surplus) * adjustments


def _count_partition_rows(
    df: DataFrame, hash_col: str, num_partitions: int
) -> np.ndarray:
    counts = df.groupBy(pmod(hash_col, num_partitions).alias("part")).count().toArrow()
    return np.bincount(*columns(counts, "part", "count"), num_partitions).astype(
        np.int64
    )


def _salt_duplicate_rows(
    df: DataFrame, hash_col: str, chunk_size: int, seed: int
) -> DataFrame:
    """Collapse duplicates to a count, then explode them in chunks with a salted hash per copy."""
    hashes = [row_hash(df, seed).alias("hash"), row_hash(df, ~seed).alias("other_hash")]
    distinct = df.select(struct("*").alias("row"), *hashes).groupBy(
        "hash", "other_hash"
    )
    distinct = checkpoint(
        distinct.agg(first("row").alias("row"), count("*").alias("repeats"))
    )
    chunk_start = explode(sequence(lit(1), "repeats", lit(chunk_size)))
    chunks = repartition_across_cores(
        distinct.withColumn("first", chunk_start), "hash", "first"
    )
    salt = explode(sequence("first", least(col("first") + chunk_size - 1, "repeats")))
    salted = chunks.withColumn("number", salt)
    return salted.select("row.*", random_order(seed, "hash", "number").alias(hash_col))


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _destination_cell(
    source: Column, rank: Column, sizes: np.ndarray, shards: int, seed: int
) -> Column:
    """Return the cell (shard and first slot) for the row at ``rank`` after permuting its partition."""
    cells_per_shard = max(1, len(sizes) // shards)
    cell_sizes = [
        _split_evenly(size, cells_per_shard)
        for size in _split_evenly(int(sizes.sum()), shards)
    ]
    capacities = np.concatenate(cell_sizes)
    first_slots = np.concatenate(
        [sizes_to_offsets(shard_cells)[:-1] for shard_cells in cell_sizes]
    )

    def assign_cells(partition_id: int) -> np.ndarray:
        allocation = sample_allocation_row(partition_id, sizes, capacities, seed)
        target_cells = np.repeat(np.arange(len(allocation)), allocation)
        return np.random.default_rng(
            [seed % 2**64, partition_id, partition_id + 1]
        ).permutation(target_cells)

    @arrow_udf("shard int, first_slot long")
    def look_up_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_partition, target_cells = None, None
        for batch in batches:
            partition_ids, ranks = map(np.asarray, batch)
            cell_ids = np.empty(len(ranks), np.int32)
            for start, size in zip(*find_runs(partition_ids)):
                if partition_ids[start] != current_partition:
                    current_partition = int(partition_ids[start])
                    target_cells = assign_cells(current_partition)
                row_slice = slice(start, start + size)
                cell_ids[row_slice] = target_cells[ranks[row_slice]]
            fields = [cell_ids // np.int32(cells_per_shard), first_slots[cell_ids]]
            yield pa.StructArray.from_arrays(fields, ["shard", "first_slot"])

    return look_up_cells(source, rank)
