"""Lookup tables that are too large to broadcast, but far smaller than the data that uses them.

Spark tasks write the table to the shared folder once. Downstream tasks memory-map the files and
copy only the entries that their rows reference. This avoids shuffling the rows, storing a copy of
an entry for every task that needs it, and loading the whole table on the driver or in a task.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from coldslate.functions.batches import list_sizes
from coldslate.operators.joins import broadcast_limit
from coldslate.runtime import shared_folder
from coldslate.sources.feather import list_data_files, write_feather
from coldslate.sources.files import HadoopFiles

KEY_HASH = "key_hash"

# Every fetch scans all key hashes, so shared tables are capped at this multiple of the broadcast
# limit. Larger tables are joined instead.
BROADCASTS_PER_TABLE = 32

# Rows are buffered until they reference this many keys, which are then fetched together.
KEYS_PER_FETCH = 400_000


def sharing_limit(spark: SparkSession) -> int:
    """Return the maximum shared table size in bytes, or -1 if the shared folder is not mounted."""
    folder = shared_folder(spark)
    is_mounted = HadoopFiles(spark, folder).qualify(folder).startswith("file:")
    return BROADCASTS_PER_TABLE * broadcast_limit(spark) if is_mounted else -1


class SharedTable(NamedTuple):
    """A table stored as uncompressed Feather files, with its key's ``xxhash64`` in ``KEY_HASH``."""

    paths: Sequence[str]
    schema: pa.Schema

    @classmethod
    def write(cls, df: DataFrame, keys: Sequence[str], folder: str) -> "SharedTable":
        hashed = df.withColumn(KEY_HASH, xxhash64(*keys)).sortWithinPartitions(KEY_HASH)
        write_feather(hashed, folder, compression=None)
        paths = [
            uri.removeprefix("file:")
            for uri in list_data_files(df.sparkSession, folder)
        ]
        return cls(paths, to_arrow_schema(hashed.schema))

    def fetch(self, rows: pa.Table, hash_cols: Sequence[str]) -> pa.Table:
        """Return the entries whose hash appears in the list columns ``hash_cols``, sorted by hash.

        Hash collisions are possible, so the caller must still compare the keys.
        """
        target_hashes = _distinct_hashes(rows, hash_cols)
        matches = []
        for path in self.paths:
            with pa.memory_map(path) as source:
                reader = pa.ipc.open_file(source)
                for batch in map(reader.get_batch, range(reader.num_record_batches)):
                    matches.append(
                        batch.take(
                            _matching_indices(
                                target_hashes, np.asarray(batch[KEY_HASH])
                            )
                        )
                    )
        if not matches:
            return self.schema.empty_table()
        return pa.table(pa.concat_batches(matches).sort_by(KEY_HASH))

    def map_blocks(
        self,
        batches: Iterator[pa.RecordBatch],
        hash_cols: Sequence[str],
        block_size: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> Iterator[pa.RecordBatch]:
        """Apply ``func`` to each block of a task's rows and the entries that block references."""
        for rows in _coalesce_batches(batches, hash_cols):
            entries = self.fetch(rows, hash_cols)
            hashes = np.asarray(entries[KEY_HASH])
            for start in range(0, len(rows), block_size):
                block = rows.slice(start, block_size)
                matches = entries.take(
                    _matching_indices(_distinct_hashes(block, hash_cols), hashes)
                )
                yield from func(block, matches).to_batches()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], hash_cols: Sequence[str]
) -> Iterator[pa.Table]:
    buffer, key_count = [], 0
    for batch in batches:
        buffer.append(batch)
        key_count += len(batch) + sum(
            list_sizes(batch[name]).sum() for name in hash_cols
        )
        if key_count >= KEYS_PER_FETCH:
            yield pa.Table.from_batches(buffer)
            buffer, key_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _distinct_hashes(rows: pa.Table, hash_cols: Sequence[str]) -> np.ndarray:
    chunks = [
        chunk for name in hash_cols for chunk in pc.list_flatten(rows[name]).chunks
    ]
    return np.sort(pa.chunked_array(chunks, pa.int64()).unique())


def _matching_indices(targets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that appear in ``targets``, which must be sorted."""
    if not len(targets):
        return np.empty(0, np.intp)
    return np.flatnonzero(
        targets.take(targets.searchsorted(hashes), mode="clip") == hashes
    )
