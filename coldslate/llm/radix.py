"""NumPy kernels for the suffix radix sort: leading digit computation and byte-wise sort passes."""

from collections.abc import Iterator

import numpy as np

from coldslate.functions.batches import splitmix64_mix
from coldslate.llm.arrays import (
    HASH_BASE,
    INVERSE_BASE,
    expand_ranges,
    run_start_mask,
    modular_powers,
    find_runs,
)

# Leading digits are computed for 2**SEGMENT_BITS suffixes at a time so the arrays fit in CPU cache.
SEGMENT_BITS = 15

# Each pass sorts on a 64-bit key: the current group ID followed by up to this many bytes.
DIGIT_BYTES = 6


def iter_leading_digit_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (starts, sizes, digits) for runs of consecutive suffixes with the same leading digit.

    A suffix's leading digit is its minimizer: the smallest hash of any k-mer in its first ``depth``
    bytes, where k is two fifths of ``depth``. Equal windows therefore have equal digits, and
    adjacent suffixes usually share one. Suffixes with fewer than ``depth`` bytes left in their text
    are skipped.
    """
    kmer_size = max(1, depth * 2 // 5)
    kmers_per_window = depth - kmer_size + 1
    step = 2**SEGMENT_BITS
    powers = modular_powers(HASH_BASE, step + depth)
    inverse_powers = modular_powers(INVERSE_BASE, step + depth)
    byte_hashes = splitmix64_mix(np.arange(1, 257))
    positions = np.arange(step + depth, dtype=np.uint64)
    position_mask = np.uint64(2 ** (step + depth).bit_length() - 1)
    text_ends = offsets[1:]
    tail_starts = np.maximum(offsets[:-1], text_ends - depth + 1)
    boundaries = np.union1d(tail_starts, text_ends)

    for base in range(0, len(data) - depth + 1, step):
        segment = data[base : base + step + depth - 1]
        prefix_sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(
            byte_hashes.take(segment) * powers[: len(segment)], out=prefix_sums[1:]
        )
        hashes = prefix_sums[kmer_size:] - prefix_sums[:-kmer_size]
        hashes *= inverse_powers[: len(hashes)]
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], kmers_per_window
        )

        is_run_start = run_start_mask(minimizers)
        low, high = np.searchsorted(boundaries, [base, base + len(minimizers)])
        is_run_start[boundaries[low:high] - base] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(minimizers))
        has_full_window = (
            starts + base
            < tail_starts[np.searchsorted(text_ends, starts + base, "right")]
        )
        starts = starts[has_full_window]
        sizes = sizes[has_full_window]
        yield starts + base, sizes, splitmix64_mix(
            hashes[minimizers[starts] & position_mask]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match an earlier suffix in the same bucket.

    ``suffixes`` are positions in ``data``, and ``is_start`` marks the first of each bucket. Each
    pass of a stable MSD radix sort splits the groups by their next bytes. Singleton groups are
    dropped, so the groups that remain at ``depth`` are exactly those with identical windows.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lookahead = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    sorted_depth = 0
    while True:
        is_candidate = ~(is_start & np.append(is_start[1:], True))
        suffixes = suffixes[is_candidate]
        is_start = is_start[is_candidate]
        if sorted_depth == depth or not len(suffixes):
            return suffixes[~is_start]
        keys = np.cumsum(is_start, dtype=np.uint64)
        width = min(
            DIGIT_BYTES, depth - sorted_depth, (64 - int(keys[-1]).bit_length()) // 8
        )
        keys <<= np.uint64(8 * width)
        keys |= lookahead[sorted_depth:].take(suffixes) >> np.uint64(64 - 8 * width)
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes.take(order)
        is_start = run_start_mask(keys.take(order))
        sorted_depth = sorted_depth + width


def find_repeats_in_runs(
    data: np.ndarray, offsets: np.ndarray, digits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate windows by sorting the suffixes of runs ordered by digit, then by position.

    Returns the run index, start offset within the run, and size of each span of duplicate windows.
    """
    bucket_starts, bucket_sizes = find_runs(digits)
    sizes = np.where(
        np.repeat(bucket_sizes > 1, bucket_sizes), np.diff(offsets) - depth + 1, 0
    )
    is_start = run_start_mask(np.repeat(np.repeat(bucket_starts, bucket_sizes), sizes))
    duplicates = np.sort(
        find_duplicate_suffixes(
            data, expand_ranges(offsets[:-1], sizes), is_start, depth
        )
    )
    run_ids = np.searchsorted(offsets, duplicates, "right") - 1
    span_starts, sizes = find_runs(duplicates - np.arange(len(duplicates)), run_ids)
    return (
        run_ids[span_starts],
        duplicates[span_starts] - offsets[run_ids[span_starts]],
        sizes,
    )
