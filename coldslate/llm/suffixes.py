"""Exact substring deduplication using a depth-limited suffix sort, keeping first occurrences.

Suffixes are radix sorted, most significant digit first, on their first ``min_bytes`` bytes only,
so the groups that are still tied at the end are exactly the duplicate windows.

1. *Count.* The leading digit is a function of the window that adjacent suffixes usually share
   (:func:`~coldslate.llm.radix.iter_leading_digit_runs`), so about thirty are shuffled as one *run*.
   A run that is alone in its bucket is already sorted, and its bytes are never shuffled.
2. *Distribute.* The other runs are shuffled to their buckets with their bytes. A bucket too large
   for one task is split by a second digit, computed from the whole window. Each task first sorts
   and deduplicates its output, so it sends a passage only once however often it occurs.
3. *Sort.* Passes over the bytes finish each bucket. Hashes only partition; equality is by bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from coldslate.functions.batches import flatten, splitmix64_mix
from coldslate.llm.arrays import (
    HASH_BASE,
    columns,
    expand_ranges,
    from_bytes,
    run_start_mask,
    sizes_to_offsets,
    modular_powers,
    rows_as_bytes,
    iter_bounded_slices,
    find_runs,
    to_bytes,
    value_sizes,
)
from coldslate.llm.frames import TEXT_BYTES_PER_BATCH, deduplicate_by_key, spare_name
from coldslate.llm.radix import iter_leading_digit_runs, find_repeats_in_runs
from coldslate.operators.joins import join_table
from coldslate.runtime import write_scratch_table, task_count

# Bytes of text whose runs are counted together: per map-side chunk and per reduce-side digit range.
TEXT_BYTES_PER_CHUNK = 8 * 2**20
TEXT_BYTES_PER_RANGE = 8 * 2**20

# Bytes of runs that a task deduplicates together before the shuffle, and that it sorts at once.
RUN_BYTES_PER_OUTPUT_BATCH = 8 * 2**20
WINDOW_BYTES_PER_OUTPUT_BATCH = 4 * 2**20
RUN_BYTES_PER_SORT = 2**18

# Run layout for the counting pass. ``shared`` is set once another run with the same digit is seen.
RUN_DTYPE = np.dtype(
    [("size", "u2"), ("start", "i4"), ("digit", "i8"), ("shared", "?"), ("doc", "i8")]
)
RUN_SCHEMA = "digit long, doc_id long, start int, size int"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, bucket_suffixes: int = 100_000
) -> DataFrame:
    """Add ``removed_spans``: the maximal UTF-8 byte ranges (zero-based, ``end`` exclusive) covered
    by substrings of length ``min_bytes`` that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Occurrences
    may overlap, but never cross documents. Null texts, texts shorter than ``min_bytes`` and rows
    with a null id have no spans; rows are deduplicated by id. ``bucket_suffixes`` is the size
    above which a bucket is split. It does not affect the result; on a very large corpus, raise it
    to a few million, which shuffles less and takes about 100 bytes of task memory per suffix.
    """
    if not 0 < min_bytes < 2**15:
        raise ValueError("min_bytes must be between 1 and 32,767")
    docs = deduplicate_by_key(docs, "doc_id")
    runs = _find_candidate_runs(docs, min_bytes)
    split_flags = runs.groupBy("digit").agg(
        (F.sum("size") > bucket_suffixes).alias("split")
    )
    skewed_buckets = write_scratch_table(split_flags.filter("split"), "crowded-buckets")
    runs = join_table(runs, skewed_buckets, ["digit"], "left", salt_by="doc_id").fillna(
        {"split": False}
    )
    run_list = collect_list(struct("digit", "start", "size", "split")).alias("runs")
    runs_by_doc = runs.groupBy("doc_id").agg(run_list)

    # Both joins keep all documents, so that Spark can reuse a single shuffle of the texts.
    docs_with_runs = docs.select("doc_id", "text").join(runs_by_doc, "doc_id", "left")
    emitted_runs = _sort_by_doc_id(docs_with_runs, "runs").mapInArrow(
        partial(_emit_runs_with_bytes, depth=min_bytes), f"{RUN_SCHEMA}, content binary"
    )
    buckets = emitted_runs.repartition(task_count(docs.sparkSession), "digit")
    duplicates = buckets.sortWithinPartitions("digit", "doc_id", "start").mapInArrow(
        partial(_sort_buckets, depth=min_bytes), "doc_id long, start int, size int"
    )

    key_col = spare_name("doc_id")
    spans_col = spare_name("spans")
    spans = _merge_spans(duplicates, min_bytes).toDF(key_col, spans_col)
    joined = docs.join(spans, col("doc_id") == col(key_col), "left")
    return joined.withColumn("removed_spans", coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def with_deduplicated_bytes(
    docs: DataFrame, min_bytes: int = 100, **options: int
) -> DataFrame:
    """Apply :func:`find_repeated_spans` and add ``kept_bytes``, the bytes outside the spans in order."""
    with_spans = find_repeated_spans(docs, min_bytes, **options)
    return with_spans.withColumn(
        "kept_bytes", _bytes_outside_spans(whole_characters=False)
    )


def remove_repeated_text(
    docs: DataFrame, min_bytes: int = 100, **options: int
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``; null text stays null.

    A character that partly overlaps a span is removed entirely, so the text stays valid UTF-8.
    """
    backup_col = spare_name("removed_spans")
    with_spans = find_repeated_spans(
        docs.withColumnRenamed("removed_spans", backup_col), min_bytes, **options
    )
    remaining_text = when(
        col("text").isNotNull(),
        _bytes_outside_spans(whole_characters=True).cast("string"),
    )
    deduplicated = with_spans.withColumn("text", remaining_text).drop("removed_spans")
    return deduplicated.withColumnRenamed(backup_col, "removed_spans")


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _sort_by_doc_id(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ids and bytes in a deterministic order, so a retried task combines the same runs."""
    selected = docs.select(
        col("doc_id").cast("long"), _text_bytes().alias("content"), *extra_cols
    )
    return selected.sortWithinPartitions("doc_id")


def _find_candidate_runs(docs: DataFrame, depth: int) -> DataFrame:
    """Return the runs that share a bucket with another run (the counting pass)."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    total_bytes = docs_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    ranges = max(4 * task_count(docs.sparkSession), total_bytes // TEXT_BYTES_PER_RANGE)
    packed_runs = _sort_by_doc_id(docs_with_id).mapInArrow(
        partial(_pack_runs_by_range, depth=depth, ranges=ranges),
        "digit_range long, runs binary",
    )
    shared_runs = packed_runs.groupBy("digit_range").applyInArrow(
        _filter_shared_runs, RUN_SCHEMA
    )
    return write_scratch_table(shared_runs, "shared-runs")


def _pack_runs_by_range(
    batches: Iterable[pa.RecordBatch], depth: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pack runs by digit range. One run per digit must go to that range; the rest are spread by hash."""
    for batch in batches:
        for chunk in iter_bounded_slices(
            value_sizes(batch["content"]), TEXT_BYTES_PER_CHUNK
        ):
            runs = _mark_shared(_find_runs(batch[chunk], depth, ranges))
            hashed_ranges = (
                splitmix64_mix(runs["doc"]) + runs["start"].astype(np.uint64)
            ) % ranges
            targets = np.where(
                run_start_mask(runs["digit"]),
                runs["digit"] >> 32,
                hashed_ranges.view(np.int64),
            )
            order = np.argsort(targets, kind="stable")
            starts, sizes = find_runs(targets[order])
            packed = from_bytes(runs.take(order), sizes * RUN_DTYPE.itemsize)
            yield pa.record_batch(
                {"digit_range": targets[order[starts]], "runs": packed}
            )


def _find_runs(docs: pa.RecordBatch, depth: int, ranges: int) -> np.ndarray:
    data, offsets = to_bytes(docs["content"])
    run_chunks = list(iter_leading_digit_runs(data, offsets, depth))
    if not run_chunks:
        return np.empty(0, RUN_DTYPE)
    starts, sizes, digits = map(np.concatenate, zip(*run_chunks))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = np.zeros(len(starts), RUN_DTYPE)
    runs["digit"] = (digits >> 32) % ranges << 32 | digits & 0xFFFFFFFF
    runs["doc"], runs["start"] = (
        np.asarray(docs["doc_id"])[doc_indices],
        starts - offsets[doc_indices],
    )
    runs["size"] = sizes
    return runs


def _mark_shared(runs: np.ndarray) -> np.ndarray:
    runs = runs.take(np.argsort(runs["digit"], kind="stable"))
    _, sizes = find_runs(runs["digit"])
    runs["shared"] |= np.repeat(sizes > 1, sizes)
    return runs


def _filter_shared_runs(parcels: pa.Table) -> pa.Table:
    runs = _mark_shared(to_bytes(parcels["runs"].combine_chunks())[0].view(RUN_DTYPE))
    runs = runs[runs["shared"]]
    return pa.table(
        _run_columns(runs["digit"], runs["doc"], runs["start"], runs["size"])
    )


def _run_columns(
    digits: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    int64_cols = {"digit": digits.astype(np.int64), "doc_id": ids.astype(np.int64)}
    return {
        **int64_cols,
        "start": starts.astype(np.int32),
        "size": sizes.astype(np.int32),
    }


def _emit_runs_with_bytes(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs with their bytes, splitting runs in skewed buckets into single windows."""
    for batch in batches:
        for runs in _extract_run_bytes(batch.filter(batch["runs"].is_valid()), depth):
            local_duplicates, remaining = _sort_locally(runs, depth)
            yield local_duplicates
            yield remaining.filter(pc.invert(remaining["split"])).drop_columns("split")
            skewed = remaining.filter(remaining["split"])
            for chunk in iter_bounded_slices(
                np.asarray(skewed["size"]) * depth, WINDOW_BYTES_PER_OUTPUT_BATCH
            ):
                yield from _sort_locally(
                    _split_into_windows(skewed[chunk], depth), depth
                )


def _extract_run_bytes(docs: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of runs with their bytes copied from the source documents."""
    data, offsets = to_bytes(docs["content"])
    run_structs, doc_indices = flatten(docs["runs"])
    runs = pa.RecordBatch.from_struct_array(run_structs)
    runs = runs.add_column(1, "doc_id", docs["doc_id"].take(doc_indices))
    run_offsets = offsets[doc_indices] + np.asarray(runs["start"])
    runs, run_offsets = runs.take(np.argsort(run_offsets)), np.sort(run_offsets)
    lengths = np.asarray(runs["size"]) + depth - 1
    for batch_slice in iter_bounded_slices(lengths, RUN_BYTES_PER_OUTPUT_BATCH):
        chunks = iter_bounded_slices(lengths[batch_slice], RUN_BYTES_PER_SORT)
        buffers = [
            data[
                expand_ranges(
                    run_offsets[batch_slice][chunk], lengths[batch_slice][chunk]
                )
            ]
            for chunk in chunks
        ]
        yield runs[batch_slice].append_column(
            "content", from_bytes(np.concatenate(buffers), lengths[batch_slice])
        )


def _split_into_windows(runs: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return one run per window, using a hash of the whole window as its digit."""
    (data, offsets), sizes = to_bytes(runs["content"]), np.asarray(runs["size"])
    windows = sliding_window_view(data, depth)[expand_ranges(offsets[:-1], sizes)]
    ids = np.repeat(runs["doc_id"], sizes)
    starts = expand_ranges(np.asarray(runs["start"]), sizes)
    digits = splitmix64_mix(windows @ modular_powers(HASH_BASE, depth))
    run_cols = _run_columns(digits, ids, starts, np.ones(len(ids)))
    return pa.record_batch({**run_cols, "content": rows_as_bytes(windows)})


def _sort_locally(
    runs: pa.RecordBatch, depth: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the duplicate ranges within this batch and the runs that still need a global check.

    Known duplicates need no bytes or bucket, so they are merged and spread across partitions by hash.
    """
    runs = runs.take(np.lexsort(columns(runs, "start", "doc_id", "digit")))
    duplicates, remaining = map(pa.concat_batches, zip(*_sort_runs([runs], depth)))
    duplicates = duplicates.take(np.lexsort(columns(duplicates, "start", "doc_id")))
    ids, starts, sizes = columns(duplicates, "doc_id", "start", "size")
    offsets = sizes_to_offsets(sizes)
    first_idx, counts = find_runs(ids, starts - offsets[:-1])
    ids = ids[first_idx]
    starts = starts[first_idx]
    sizes = offsets[first_idx + counts] - offsets[first_idx]
    duplicate_cols = _run_columns(
        splitmix64_mix(ids) + starts.astype(np.uint64), ids, starts, sizes
    )
    return (
        pa.record_batch({**duplicate_cols, "content": pa.nulls(len(ids), pa.binary())}),
        remaining,
    )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    known_duplicates = []

    def iter_unresolved_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_content = batch["content"].is_valid()
            known_duplicates.append(
                batch.select(["doc_id", "start", "size"]).filter(pc.invert(has_content))
            )
            yield batch.filter(has_content)

    for duplicates, _ in _sort_runs(iter_unresolved_runs(), depth):
        yield pa.concat_batches(
            [duplicates, *(chunk.cast(duplicates.schema) for chunk in known_duplicates)]
        )
        known_duplicates.clear()
    yield from known_duplicates


def _sort_runs(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the duplicate windows in ordered runs, and the runs that contain a first occurrence.

    If a bucket continues into the next batch, only the latter are carried over, so memory use
    scales with the bucket's distinct windows rather than its duplicates.
    """
    carryover = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([carryover, batch]) if carryover else batch
        bucket_starts, _ = find_runs(np.asarray(batch["digit"]))
        bucket_bounds = np.append(bucket_starts, len(batch))
        bucket_sizes = np.add.reduceat(
            value_sizes(batch["content"]), bucket_starts, dtype=np.int64
        )
        for chunk in iter_bounded_slices(bucket_sizes, RUN_BYTES_PER_SORT):
            runs = batch[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            digits, ids, run_starts, sizes = columns(
                runs, "digit", "doc_id", "start", "size"
            )
            run_idx, window_offsets, counts = find_repeats_in_runs(
                *to_bytes(runs["content"]), digits, depth
            )
            duplicates = _run_columns(
                digits[run_idx],
                ids[run_idx],
                run_starts[run_idx] + window_offsets,
                counts,
            )
            remaining = runs.filter(np.bincount(run_idx, counts, len(runs)) < sizes)
            yield pa.record_batch(duplicates).drop_columns("digit"), remaining
        carryover = remaining.filter(np.asarray(remaining["digit"]) == digits[-1])


def _merge_spans(duplicates: DataFrame, depth: int) -> DataFrame:
    """Merge adjacent or overlapping ranges of duplicate windows into spans per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    is_span_start = col("start") > coalesce(
        F.max("end").over(preceding_window), lit(-1)
    )
    with_span_ids = (
        duplicates.withColumn("end", col("start") + col("size") + (depth - 1))
        .withColumn("opens", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens").over(running_window))
    )
    bounds = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "bounds"
    )
    spans = with_span_ids.groupBy("doc_id", "span").agg(bounds)
    return spans.groupBy("doc_id").agg(sort_array(collect_list("bounds")))


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of ``text`` that lie outside ``removed_spans``."""

    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        (data, offsets), (bounds, doc_indices) = to_bytes(contents), flatten(spans)
        starts, ends = (
            offsets[doc_indices] + positions for positions in bounds.flatten()
        )
        if whole_characters:
            # A UTF-8 character has up to three continuation bytes.
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        keep_mask = np.ones(len(data), bool)
        keep_mask[expand_ranges(starts, ends - starts)] = False
        return from_bytes(
            data[keep_mask], np.diff(sizes_to_offsets(keep_mask)[offsets])
        )

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, spans in batches:
            for chunk in iter_bounded_slices(
                value_sizes(contents), TEXT_BYTES_PER_BATCH
            ):
                yield remove_spans(contents[chunk], spans[chunk])

    return remove_spans_udf(_text_bytes(), "removed_spans")
