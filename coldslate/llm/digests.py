"""SHA-256 digests of sorted id lists that may be too large for a single row or task."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coldslate.functions.batches import to_lists
from coldslate.llm.arrays import find_runs
from coldslate.llm.frames import repartition_and_sort


def compute_id_list_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Compute the hex ``sha256`` of the ascending, comma-joined ids for each binary key.

    Sorting and serialisation are distributed across tasks, even for a skewed key. Hashing is
    sequential, so the serialised chunks are streamed through it in order, in constant memory.
    """
    ids_df = df.select(key_col, id_col).toDF("key", "id")
    sorted_df = ids_df.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    chunks_df = sorted_df.mapInArrow(
        _serialise_id_chunks, "key binary, first long, text string"
    )
    digests_df = repartition_and_sort(chunks_df, "key", "first").mapInArrow(
        _hash_chunks_by_key, "key binary, sha256 string"
    )
    return digests_df.withColumnRenamed("key", key_col)


def _serialise_id_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts, sizes = find_runs(np.asarray(batch["key"].dictionary_encode().indices))
        chunks = pc.binary_join(to_lists(batch["id"].cast(pa.string()), sizes), ",")
        yield batch.take(starts).rename_columns(["key", "first"]).append_column(
            "text", chunks
        )


def _hash_chunks_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each key's chunks, carrying over the last key as it may continue in the next batch."""
    hashers = {}
    for batch in filter(len, batches):
        for key, chunk in zip(batch["key"].to_pylist(), batch["text"]):
            if key in hashers:
                hashers[key].update(b",")
            hashers.setdefault(key, hashlib.sha256()).update(chunk.as_buffer())
        carryover = dict([hashers.popitem()])
        yield from _emit_digests(hashers)
        hashers = carryover
    yield from _emit_digests(hashers)


def _emit_digests(hashers: dict) -> Iterator[pa.RecordBatch]:
    if hashers:
        digests = [hasher.hexdigest() for hasher in hashers.values()]
        yield pa.record_batch({"key": list(hashers), "sha256": digests})
