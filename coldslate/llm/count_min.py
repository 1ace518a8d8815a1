"""Count-min sketch prefilter that identifies most unique keys without grouping the rows.

A count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so an estimate of one
guarantees uniqueness. Nothing more is needed, so counters saturate at two and are collected as bits.

The sketch grows with the row count. If it would exceed the broadcast limit, keys are hash-partitioned
into *slices* with one sketch each, which keeps the false positive rate constant at any scale. Within
a sketch, each chunk of counters (identified by the ``strip`` column) is summed by a single task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from coldslate.functions.batches import splitmix64_mix
from coldslate.functions.hashing import random_bucket
from coldslate.llm.arrays import HASH_BASE, from_bytes, modular_powers, find_runs
from coldslate.llm.frames import repartition_and_sort
from coldslate.operators.joins import DEFAULT_BROADCAST_BYTES
from coldslate.runtime import write_scratch_table

# Sketch rows, and counters per key in each row. These give a false positive rate of about 1%.
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 4

COUNTERS_PER_CHUNK = 2**23


@dataclass(frozen=True)
class _SketchLayout:
    """Row-major layout of a sketch with ``width`` counters per row."""

    width: int

    def counters_of(self, keys: pa.Array) -> np.ndarray:
        """Return flat counter indices, with one row per key and one column per sketch row."""
        seeded_keys = np.asarray(keys).view(np.uint64)[:, None] + modular_powers(
            HASH_BASE, SKETCH_DEPTH
        )
        columns = (splitmix64_mix(seeded_keys) % np.uint64(self.width)).astype(np.int64)
        return columns + self.width * np.arange(SKETCH_DEPTH)

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch's non-zero counters by chunk, packed as ``offset << 1 | (count > 1)``."""
        for batch in filter(len, batches):
            indices, counts = np.unique(self.counters_of(batch[0]), return_counts=True)
            chunk_ids, offsets = np.divmod(indices, COUNTERS_PER_CHUNK)
            entries = (offsets << 1 | (counts > 1)).astype(np.uint32)
            starts, sizes = find_runs(chunk_ids)
            packed = from_bytes(entries, entries.itemsize * sizes)
            yield pa.record_batch({"strip": chunk_ids[starts], "content": packed})

    def add_up(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge partial counts sorted by chunk into per-chunk bitmaps of the counters above one."""
        partials = (
            entry
            for b in batches
            for entry in zip(b["strip"].to_pylist(), b["content"])
        )
        for chunk_id, chunk_partials in groupby(partials, itemgetter(0)):
            size = min(
                COUNTERS_PER_CHUNK,
                SKETCH_DEPTH * self.width - chunk_id * COUNTERS_PER_CHUNK,
            )
            counts = np.zeros(size, np.uint8)
            for _, content in chunk_partials:
                entries = np.frombuffer(content.as_buffer(), np.uint32)
                counts[entries >> 1] = np.minimum(
                    counts[entries >> 1] + 1 + (entries & 1), 2
                )
            bitmap = np.packbits(counts > 1).tobytes()
            yield pa.record_batch({"strip": [chunk_id], "content": [bitmap]})


def flag_possible_duplicates(
    rows: DataFrame,
    key: str,
    row_count: int,
    max_sketch_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Materialise the rows with a ``maybe_repeated`` flag that is false only if ``key`` is unique.

    Input rows are not shuffled. ``row_count`` sizes the sketch; an inaccurate value only affects the
    false positive rate. At most ``max_sketch_bytes`` are collected and broadcast at a time.
    """
    width = COUNTERS_PER_KEY * max(row_count, 1)
    n_slices = math.ceil(SKETCH_DEPTH * width / (8 * max_sketch_bytes))
    sketch = _SketchLayout(max(1, int(width / n_slices)))
    partitioned_df = write_scratch_table(
        rows.withColumn("slice", random_bucket(n_slices, 1, key)), "keys", "slice"
    )
    slices = (
        partitioned_df.filter(col("slice") == slice_id).drop("slice")
        for slice_id in range(n_slices)
    )
    return reduce(
        DataFrame.union,
        (_flag_with_sketch(slice_df, key, sketch) for slice_df in slices),
    )


def _flag_with_sketch(rows: DataFrame, key: str, sketch: _SketchLayout) -> DataFrame:
    schema = "strip long, content binary"
    partial_counts = rows.select(xxhash64(key)).mapInArrow(sketch.count, schema)
    chunk_bitmaps = repartition_and_sort(partial_counts, "strip").mapInArrow(
        sketch.add_up, schema
    )
    bitmap = np.zeros(math.ceil(SKETCH_DEPTH * sketch.width / 8), np.uint8)
    for chunk_id, content in chunk_bitmaps.collect():
        bitmap[chunk_id * COUNTERS_PER_CHUNK // 8 :][: len(content)] = np.frombuffer(
            content, np.uint8
        )
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_possible_duplicate(keys: pa.Array) -> pa.Array:
        indices = sketch.counters_of(keys)
        return pa.array(
            (broadcast_bitmap.value[indices >> 3] & 128 >> (indices & 7)).all(axis=1)
        )

    try:
        flagged_df = rows.withColumn(
            "maybe_repeated", is_possible_duplicate(xxhash64(key))
        )
        return write_scratch_table(flagged_df, "screened")
    finally:
        broadcast_bitmap.destroy()
