"""Near-duplicate embedding detection using binary codes, verified on the full vectors.

A code holds the signs of a randomly rotated unit vector, and its correction factor is the cosine
between the vector and those signs. Rotated back and divided by the factor, the code is an unbiased
estimate of the vector with a known variance (after Gao and Long, 2024). Every vector has two codes
under independent rotations, so one vector's first and another's second give an unbiased estimate of
their inner product. Only pairs whose upper confidence bound reaches the threshold are recomputed.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat_ws, count, lit, when, xxhash64

from coldslate.llm.arrays import rows_as_bytes
from coldslate.llm.frames import deduplicate_by_key
from coldslate.llm.linking import SimilarityJoin, similarity_join
from coldslate.llm.vectors import (
    sample_vectors,
    is_finite_nonzero,
    to_padded_matrix,
    paired_dot_products,
    normalize_rows,
)

FACTOR_DTYPE = np.dtype("<f4")

# Probability that a pair exactly at the threshold shares no LSH band.
TOLERANCE = 1e-5

# Both rotation matrices are sent to every task, so the vector dimension is capped.
MAX_DIMENSIONS = 4096

# Band widths in bytes. The first that meets both limits is used: the number of unrelated vectors
# in a vector's bucket, and the fraction of unrelated pairs that collide in any band.
BAND_WIDTHS = (2, 3, 4, 5, 6)
FALSE_CANDIDATES_PER_BUCKET = 16
FALSE_CANDIDATE_RATE = 0.0075

# Stop widening bands once meeting the tolerance would require more than this many.
MAX_BANDS = 512


class RotatedSignCodes:
    """Cosine similarity estimated from sign codes, for vectors of up to ``width`` dimensions.

    Slices of the codes also serve as LSH bands for candidate generation. For any ``band_bytes``,
    the band count is set so that a pair exactly at ``threshold`` is missed with probability about
    ``tolerance``. The confidence bound is ``deviations`` standard errors above the estimate.
    """

    def __init__(
        self,
        width: int,
        threshold: float = 0.98,
        band_bytes: int = 2,
        tolerance: float = TOLERANCE,
        deviations: float = 5.0,
        seed: int = 42,
    ):
        self.width = _validate_dimensions(width)
        self.threshold = threshold
        self.deviations = deviations
        self.bands = _required_band_count(threshold, band_bytes, tolerance)
        self.band_bytes = band_bytes
        self.bits = 64 * math.ceil(max(width, 4 * band_bytes * self.bands) / 64)
        rng = np.random.default_rng(seed)
        self.rotations = [_random_rotation(self.bits, width, rng) for _ in range(2)]

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes: both codes, then both correction factors."""
        rotated = [unit_vectors @ rotation.T for rotation in self.rotations]
        codes = [np.packbits(values > 0, axis=1) for values in rotated]
        factors = np.column_stack([np.abs(values).sum(axis=1) for values in rotated])
        return np.hstack(
            [
                *codes,
                (factors / math.sqrt(self.bits)).astype(FACTOR_DTYPE).view(np.uint8),
            ]
        )

    def estimate(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's estimated cosine and its standard error evaluated at the threshold."""
        (unique_left, left), (unique_right, right) = (
            np.unique(x, return_inverse=True) for x in (left, right)
        )
        unique_left, left_variance = self._restore(sketches[unique_left], 0)
        unique_right, right_variance = self._restore(sketches[unique_right], 1)
        left_variance = left_variance[left]
        right_variance = right_variance[right]
        variance = (left_variance + right_variance) * (1 - self.threshold**2)
        variance += left_variance * right_variance * self.width
        return paired_dot_products(unique_left, left, unique_right, right), np.sqrt(
            variance
        )

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        estimates, std_errors = self.estimate(sketches, left, right)
        return estimates + self.deviations * std_errors >= self.threshold

    def similarity(
        self, content: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = normalize_rows(to_padded_matrix(content, self.width))
        return paired_dot_products(unit_vectors, left, unit_vectors, right)

    def _restore(
        self, sketches: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode vector estimates from one code, with their variance per orthogonal direction."""
        code_bytes = self.bits // 8
        signs = (
            np.unpackbits(
                sketches[:, code_index * code_bytes : (code_index + 1) * code_bytes],
                axis=1,
            )
            * 2.0
            - 1
        )
        factors = (
            sketches[:, 2 * code_bytes :]
            .copy()
            .view(FACTOR_DTYPE)[:, code_index]
            .astype(float)
        )
        vectors = (
            signs
            @ self.rotations[code_index]
            / (factors[:, None] * math.sqrt(self.bits))
        )
        return vectors.astype(np.float32), (1 / factors**2 - 1) / (self.bits - 1)


def _validate_dimensions(width: int) -> int:
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} values")
    return width


def _random_rotation(num_bits: int, width: int, rng: np.random.Generator) -> np.ndarray:
    """Sample the first ``width`` columns of a uniform rotation; the rest only multiply padding."""
    rotation, upper_triangular = np.linalg.qr(rng.standard_normal((num_bits, width)))
    return (rotation * np.sign(np.diag(upper_triangular))).astype(np.float32)


def _band_collision_probability(
    cosine: np.ndarray | float, band_bytes: int
) -> np.ndarray | float:
    """Return the probability that two vectors agree on every sign bit of one band."""
    return (1 - np.arccos(cosine) / math.pi) ** (8 * band_bytes)


def _required_band_count(
    threshold: float, band_bytes: int, tolerance: float = TOLERANCE
) -> int:
    if not (0 < threshold < 1 and 0 < tolerance < 1):
        raise ValueError("threshold and tolerance must lie between 0 and 1")
    return math.ceil(
        math.log(tolerance)
        / math.log1p(-_band_collision_probability(threshold, band_bytes))
    )


def choose_band_bytes(
    unit_vectors: np.ndarray, scopes: np.ndarray, num_vectors: int, threshold: float
) -> int:
    """Choose the narrowest band width that limits false candidates among ``num_vectors`` vectors.

    Bucket sizes are estimated from the angles between the sampled unit vectors within each scope.
    Vectors that share a direction agree on most signs, so they get wider bands. Exact duplicates
    count once, and pairs that would usually collide even in the widest bands are excluded.
    """
    _, unique_indices = np.unique(
        np.column_stack([scopes, unit_vectors]), axis=0, return_index=True
    )
    same_scope = np.triu(scopes[unique_indices, None] == scopes[unique_indices], 1)
    pair_counts, bin_edges = np.histogram(
        (unit_vectors[unique_indices] @ unit_vectors[unique_indices].T)[same_scope],
        2000,
        (-1, 1),
    )
    # Scales sampled pair counts to the average number of pairs per vector in the full dataset.
    scale_factor = num_vectors / max(math.comb(len(unit_vectors), 2), 1)

    def candidate_probability(band_bytes: int) -> np.ndarray:
        return 1 - (
            1 - _band_collision_probability(bin_edges[1:], band_bytes)
        ) ** _required_band_count(threshold, band_bytes)

    feasible_widths = [
        size
        for size in BAND_WIDTHS
        if _required_band_count(threshold, size) <= MAX_BANDS
    ]
    *narrower_widths, max_width = feasible_widths or BAND_WIDTHS[:1]
    unrelated_counts = pair_counts * (candidate_probability(max_width) < 0.5)
    for band_bytes in narrower_widths:
        false_per_bucket = scale_factor * (
            unrelated_counts @ _band_collision_probability(bin_edges[1:], band_bytes)
        )
        false_candidates = unrelated_counts @ candidate_probability(band_bytes)
        if (
            false_per_bucket <= FALSE_CANDIDATES_PER_BUCKET
            and false_candidates <= FALSE_CANDIDATE_RATE * pair_counts.sum()
        ):
            return band_bytes
    return max_width


def cosine_join(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    band_bytes: int | None = None,
    sample_rows: int = 1024,
    **options: int,
) -> SimilarityJoin:
    """Build a self-join of vectors whose double-precision cosine is at least ``threshold``.

    Vectors are compared only if they have equal length and, when ``within`` is set, the same
    non-null value in that column. Vectors that are null, empty or zero, contain a null or
    non-finite value, or have no id never match. Rows are deduplicated by id.

    Wider bands give fewer false candidates but need more bands for the same false negative bound.
    By default :func:`choose_band_bytes` sets ``band_bytes`` from at most ``sample_rows`` vectors.
    """
    blocking_key = col(within) if within else lit(0)
    prepared_df = deduplicate_by_key(vectors, "vec_id").select(
        col("vec_id").cast("long").alias("id"),
        when(
            is_finite_nonzero("embedding") & blocking_key.isNotNull(), col("embedding")
        ).alias("content"),
        xxhash64(blocking_key, F.size("embedding")).alias("scope"),
    )
    num_vectors, width = prepared_df.agg(
        count("content"), F.max(array_size("content"))
    ).first()
    width = _validate_dimensions(width or 1)
    if not band_bytes:
        sample = sample_vectors(
            prepared_df.dropna(), "id", num_vectors, sample_rows, seed=1
        )
        unit_vectors = normalize_rows(to_padded_matrix(sample["content"], width))
        band_bytes = choose_band_bytes(
            unit_vectors, np.asarray(sample["scope"]), num_vectors, threshold
        )
    measure = RotatedSignCodes(width, threshold, band_bytes)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_valid = np.asarray(batch["content"].is_valid())
            unit_vectors = normalize_rows(
                to_padded_matrix(batch["content"].drop_null(), measure.width)
            )
            take_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            sketches = rows_as_bytes(measure.sketch(unit_vectors)).take(take_indices)
            yield batch.drop_columns("content").append_column("sketch", sketches)

    fingerprint_parts = [xxhash64(lit(salt), "scope", "content") for salt in range(2)]
    fingerprinted_df = prepared_df.withColumns(
        {
            "fingerprint": concat_ws(" ", *map(F.hex, fingerprint_parts)),
            "bytes": lit(8 * measure.width),
        }
    )
    schema = "id long, scope long, fingerprint string, bytes int, sketch binary"
    sketches_df = fingerprinted_df.mapInArrow(sketch_batches, schema)
    return similarity_join(
        sketches_df, prepared_df.select("id", "content"), measure, **options
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    **options: int,
) -> DataFrame:
    """Return one row per vector of :func:`cosine_join` with ``n_links``, ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the vector has that id).
    """
    components_df = cosine_join(vectors, threshold, within, **options).classes()
    return components_df.withColumnsRenamed(
        {"id": "vec_id", "class_id": "component_id"}
    )
