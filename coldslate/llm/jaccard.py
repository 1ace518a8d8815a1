"""Near-duplicate document detection using the Jaccard similarity of word n-grams.

Candidates share a band of MinHash values. Further values are then compared a few at a time, and a
pair is pruned as soon as the posterior probability that it reaches the threshold falls below a
tolerance (after Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their full
n-gram sets, so there are no false positives.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coldslate.functions.batches import splitmix64_mix
from coldslate.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    rows_as_bytes,
    iter_bounded_slices,
    value_sizes,
)
from coldslate.llm.frames import (
    TEXT_BYTES_PER_BATCH,
    deduplicate_by_key,
    spare_name,
    sanitised_text,
)
from coldslate.llm.linking import SimilarityJoin, similarity_join
from coldslate.llm.words import Words, ngram_hashes

# Number of MinHash values compared between posterior checks.
HASHES_PER_ROUND = 16

# A sketch keeps 16 bits of each value, so distinct values collide with probability 1/65,536.
MINHASH_DTYPE = np.dtype("<u2")

# Batch sizes for hashing (in n-grams) and bitset intersection (in 64-bit words).
NGRAMS_PER_BATCH = 2**16
SET_WORDS_PER_BATCH = 2**20


class BayesianJaccard:
    """Jaccard similarity over sets of lowercased n-grams of ``width`` words.

    A shorter text forms a single n-gram. N-grams are identified by 64-bit hashes. A pair exactly
    at ``threshold`` shares no band with probability at most ``miss_chance``, and more similar pairs
    far less often. A candidate is pruned when its posterior falls below ``tolerance``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        width: int = 5,
        tolerance: float = 1e-9,
        miss_chance: float = 1e-6,
        band_values: int = 5,
        seed: int = 42,
    ):
        if not all(0 < value < 1 for value in (threshold, tolerance, miss_chance)):
            raise ValueError(
                "threshold, tolerance and miss_chance must lie between 0 and 1"
            )
        if min(width, band_values) < 1:
            raise ValueError("width and band_values must be positive")
        self.threshold, self.width = threshold, width
        self.bands = math.ceil(
            math.log(miss_chance) / math.log1p(-(threshold**band_values))
        )
        self.band_bytes = band_values * MINHASH_DTYPE.itemsize
        num_hashes = self.bands * band_values
        self.factors = (
            np.random.default_rng(seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )
        round_ends = [
            *range(HASHES_PER_ROUND, num_hashes, HASHES_PER_ROUND),
            num_hashes,
        ]
        self.matches_needed = {
            num_compared: int(
                (posterior_tail_probability(threshold, num_compared) < tolerance).sum()
            )
            for num_compared in round_ends
        }

    def gram_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes in ascending order, and the count per text."""
        words = Words.of(texts)
        positions = words.places()
        is_complete = (
            positions >= np.minimum(words.counts, self.width)[words.owners] - 1
        )
        ngrams = ngram_hashes(words.hashes(), positions, self.width)[is_complete]
        text_indices = words.owners[is_complete]
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        for start, end in zip(offsets, offsets[1:]):
            ngrams[start:end].sort()
        is_first = run_start_mask(ngrams, text_indices)
        return ngrams[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def sketch(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's n-gram set digest and MinHash signature (null if it has no words)."""
        ngrams, sizes = self.gram_sets(texts)
        offsets = sizes_to_offsets(sizes)
        non_empty = np.flatnonzero(sizes)
        digests = [
            hashlib.sha256(ngrams[a:b]).digest()[:16]
            for a, b in zip(offsets, offsets[1:])
        ]
        minhashes = np.empty((len(self.factors), len(non_empty)), np.uint32)
        for chunk in iter_bounded_slices(sizes[non_empty], NGRAMS_PER_BATCH):
            starts = offsets[non_empty[chunk]]
            hashes = (
                ngrams[starts[0] : offsets[non_empty[chunk][-1] + 1]].astype(np.uint32)
                | 1
            )
            for row, factor in zip(minhashes, self.factors):
                row[chunk] = np.minimum.reduceat(hashes * factor, starts - starts[0])
        sketches = rows_as_bytes(splitmix64_mix(minhashes.T).astype(MINHASH_DTYPE))
        take_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        return pa.array(digests, pa.binary()), sketches.take(take_indices)

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        minhashes = sketches.view(MINHASH_DTYPE)
        candidates = np.arange(len(left))
        matches = 0
        start = 0
        for end, min_matches in self.matches_needed.items():
            round_hashes = minhashes[:, start:end]
            matches = matches + (
                round_hashes[left[candidates]] == round_hashes[right[candidates]]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return np.bincount(candidates, minlength=len(left)) > 0

    def similarity(
        self, content: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute Jaccard similarity using bitsets of the n-grams found in at least two texts."""
        ngrams, sizes = self.gram_sets(content)
        _, ngram_ids, doc_freqs = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[ngram_ids] > 1
        bit_indices = (np.cumsum(doc_freqs > 1) - 1)[ngram_ids[is_shared]].astype(
            np.uint64
        )
        bitsets = np.zeros(
            (len(sizes), int((doc_freqs > 1).sum()) // 64 + 1), np.uint64
        )
        text_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        np.bitwise_or.at(
            bitsets,
            (text_indices, bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63),
        )

        intersection_sizes = np.empty(len(left))
        for chunk in iter_bounded_slices(
            np.full(len(left), bitsets.shape[1]), SET_WORDS_PER_BATCH
        ):
            intersection_sizes[chunk] = np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1)
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def posterior_tail_probability(threshold: float, num_compared: int) -> np.ndarray:
    """Return the posterior probability of similarity >= ``threshold`` for each match count.

    Under a uniform prior, ``m`` matches among ``n`` compared values give a Beta(m + 1, n - m + 1)
    posterior, whose upper tail is the probability of at most ``m`` successes in ``n + 1`` trials.
    """
    match_counts = np.arange(num_compared + 1)
    log_binomials = np.array(
        [math.log(math.comb(num_compared + 1, m)) for m in range(num_compared + 1)]
    )
    log_pmf = (
        log_binomials
        + match_counts * math.log(threshold)
        + (num_compared + 1 - match_counts) * math.log1p(-threshold)
    )
    return np.cumsum(np.exp(log_pmf))


def jaccard_join(
    docs: DataFrame, measure: BayesianJaccard | None = None, **options: int
) -> SimilarityJoin:
    """Build a similarity self-join of documents, by default on word 5-grams at threshold 0.8.

    Null, empty and blank texts and rows without an id never match. Rows are deduplicated by id.
    Documents with identical n-gram sets are treated as exact duplicates.
    """
    measure = measure or BayesianJaccard()
    texts_df = deduplicate_by_key(docs, "doc_id").select(
        col("doc_id").cast("long").alias("id"), sanitised_text().alias("content")
    )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = value_sizes(batch["content"])
            for chunk in iter_bounded_slices(sizes, TEXT_BYTES_PER_BATCH):
                columns = [
                    batch["id"][chunk],
                    sizes[chunk],
                    *measure.sketch(batch["content"][chunk]),
                ]
                yield pa.record_batch(columns, ["id", "bytes", "fingerprint", "sketch"])

    sketches_df = texts_df.mapInArrow(
        sketch_batches, "id long, bytes int, fingerprint binary, sketch binary"
    )
    return similarity_join(
        sketches_df.withColumn("scope", lit(0)), texts_df, measure, **options
    )


def find_near_duplicate_classes(
    docs: DataFrame, measure: BayesianJaccard | None = None, **options: int
) -> DataFrame:
    """Return ``n_links``, ``class_id`` and ``kept`` for each document of :func:`jaccard_join`."""
    classes_df = jaccard_join(docs, measure, **options).classes()
    return classes_df.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, measure: BayesianJaccard | None = None, **options: int
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate class, and all unmatched rows."""
    docs = deduplicate_by_key(docs, "doc_id")
    join_key = spare_name("doc_id")
    classes_df = find_near_duplicate_classes(docs, measure, **options)
    duplicates_df = classes_df.filter(~col("kept")).select(
        col("doc_id").alias(join_key)
    )
    return docs.join(duplicates_df, col("doc_id") == col(join_key), "left_anti")
