"""PCA whitening: rotate and scale embeddings so that their covariance is the identity.

Tasks reduce blocks of centred vectors to the R factor of a QR factorisation, and the factors are
merged by tree reduction (TSQR; Demmel et al., 2012). The final R has the singular values and right
singular vectors of the full centred matrix, which :mod:`.bidiagonal` computes. No covariance matrix
is formed, so a large common offset or a low-variance direction causes no loss of accuracy.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, when

from coldslate.functions.batches import from_matrix
from coldslate.llm.bidiagonal import EPSILON, Bidiagonal
from coldslate.llm.vectors import is_finite, to_padded_matrix
from coldslate.runtime import write_scratch_table

# Limit dimensionality because the R factor is collected and the projection matrix is broadcast.
MAX_WIDTH = 4096

# Number of values a task factorises at once, and number of R factors it merges.
BLOCK_VALUES = 2**18
FAN_IN = 16

MAX_LONG = 2**63 - 1

SCATTER_SCHEMA = "part int, size long, mean array<double>, triangle array<double>"


@dataclass(frozen=True)
class Scatter:
    """Mergeable summary of vectors: their count, mean and the ``R`` factor of the centred rows."""

    size: int
    mean: np.ndarray
    triangle: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Scatter":
        return cls(0, np.zeros(width), np.zeros((width, width)))

    def merge(self, other: "Scatter") -> "Scatter":
        """Merge two summaries, adding one correction row for the difference between their means."""
        size = self.size + other.size
        mean_delta = other.mean - self.mean
        correction = mean_delta * math.sqrt(self.size * other.size / size)
        r_factor = np.linalg.qr(
            np.vstack([self.triangle, other.triangle, correction]), mode="r"
        )
        return Scatter(size, self.mean + mean_delta * (other.size / size), r_factor)


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``size`` vectors, in descending order of variance.

    ``directions`` holds unit column vectors whose largest-magnitude entry is positive, ``spreads``
    the population standard deviations, and ``explained`` the explained variance ratios. The mean is
    stored as an ``anchor`` plus an ``offset``, which retains more precision than their sum.
    """

    size: int
    anchor: np.ndarray
    offset: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``: each ``embedding`` centred, projected and scaled to unit variance.

        Short vectors are zero-padded. The result is null for vectors that are null, contain a null
        or non-finite value, or are longer than any seen during fitting. No rows are dropped.
        """
        anchor = self.anchor
        offset = self.offset
        width = len(self.anchor)
        projection = vectors.sparkSession.sparkContext.broadcast(
            self.directions / self.spreads
        )

        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            centred = to_padded_matrix(embeddings, width) - anchor - offset
            return from_matrix(centred @ projection.value)

        is_valid = is_finite("embedding") & (F.size("embedding") <= width)
        whitened = project(when(is_valid, col("embedding")))
        return vectors.withColumn("whitened", when(is_valid, whitened))


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components (default: all) on the ``embedding`` column.

    Vectors that are null or contain a null or non-finite value are skipped, shorter ones are
    zero-padded, and rows are not deduplicated. Directions with numerically zero variance cannot be
    whitened and are dropped, so empty input or all-identical vectors yield no components. For
    directions of equal variance, the choice of orthonormal basis is arbitrary.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("components must be at least 1")
    anchor, scatter = measure_scatter(vectors, "embedding")
    bidiagonal = Bidiagonal.of(scatter.triangle)
    singular_values = bidiagonal.singular_values()
    tolerance = (
        8 * EPSILON * max(len(anchor), math.sqrt(scatter.size)) * singular_values[0]
    )
    leading = singular_values[singular_values > tolerance][:n_components]

    directions = bidiagonal.right_vectors(leading)
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(leading))]
    )
    variance_ratios = np.square(leading / math.hypot(*singular_values))
    std_devs = leading / math.sqrt(scatter.size)
    return WhiteningModel(
        scatter.size, anchor, scatter.mean, directions, std_devs, variance_ratios
    )


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity; 0 if empty."""
    _, scatter = measure_scatter(vectors.filter(F.size(column) > 0), column)
    if not scatter.size:
        return 0.0
    covariance = scatter.triangle.T @ scatter.triangle / scatter.size
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def exact_deviation(vectors: DataFrame, row_count: int) -> Column:
    """Return the exact squared distance of an integer ``embedding`` from the mean of all
    ``row_count`` embeddings, scaled by ``row_count`` squared. Null on 64-bit overflow.
    """
    by_dimension = vectors.select(posexplode("embedding")).groupBy("pos")
    sums = sorted(by_dimension.agg(F.sum(col("col").cast("decimal(38, 0)"))).collect())
    means = [divmod(int(total), row_count) for _, total in sums] or [(0, 0)]
    quotients, remainders = np.array(means, np.int64).T

    @arrow_udf("long")
    def deviations(embeddings: pa.Array) -> pa.Array:
        values = to_padded_matrix(embeddings, len(quotients), np.int64)
        # Integers overflow silently, so rule out large differences in floating point first.
        in_range = np.abs(values.astype(float) - quotients) < 2.0**62
        in_range &= np.abs((values - quotients) * float(row_count)) < 2.0**62
        deltas = np.abs((values - quotients) * row_count - remainders)
        cumulative = np.cumsum(np.square(deltas.astype(np.uint64)), axis=1)
        valid = (
            in_range & (deltas <= math.isqrt(MAX_LONG)) & (cumulative <= MAX_LONG)
        ).all(axis=1)
        return pa.array(cumulative[:, -1].astype(np.int64), mask=~valid)

    return deviations("embedding")


def measure_scatter(vectors: DataFrame, column: str) -> tuple[np.ndarray, Scatter]:
    """Return one finite vector as the anchor, and the scatter of finite vectors relative to it."""
    valid_df = vectors.filter(is_finite(column)).select(col(column).alias("vector"))
    longest = valid_df.orderBy(F.size("vector").desc(), "vector").first()
    anchor = np.array(longest.vector if longest and longest.vector else [0], float)
    if len(anchor) > MAX_WIDTH:
        raise ValueError(f"vectors may have at most {MAX_WIDTH} values")

    partial_scatters = valid_df.mapInArrow(
        partial(_reduce_vectors, anchor=anchor), SCATTER_SCHEMA
    )
    scatters = write_scratch_table(partial_scatters, "triangles")
    n_partitions = (scatters.agg(F.max("part")).first()[0] or 0) + 1
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled = scatters.repartitionById(n_partitions, "part").sortWithinPartitions(
            "part"
        )
        scatters = shuffled.mapInArrow(
            partial(_reduce_scatters, width=len(anchor)), SCATTER_SCHEMA
        )
    scatter = _merge_scatters(
        _deserialize_scatters(scatters.toArrow().to_batches()), len(anchor)
    )
    if not np.isfinite(scatter.triangle).all():
        raise ValueError("the vectors lie too far apart for double precision")
    return anchor, scatter


def _reduce_vectors(batches: Iterable[pa.RecordBatch], anchor: np.ndarray) -> Iterator:
    width = len(anchor)
    block_rows = max(BLOCK_VALUES // width, width)

    def iter_centred_blocks() -> Iterator[Scatter]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = (
                    to_padded_matrix(batch["vector"].slice(start, block_rows), width)
                    - anchor
                )
                mean = block.mean(axis=0)
                yield Scatter(len(block), mean, block - mean)

    return _serialize_scatter(_merge_scatters(iter_centred_blocks(), width))


def _reduce_scatters(batches: Iterable[pa.RecordBatch], width: int) -> Iterator:
    return _serialize_scatter(_merge_scatters(_deserialize_scatters(batches), width))


def _merge_scatters(scatters: Iterable[Scatter], width: int) -> Scatter:
    return reduce(Scatter.merge, scatters, Scatter.empty(width))


def _serialize_scatter(scatter: Scatter) -> Iterator[pa.RecordBatch]:
    if scatter.size:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        mean, r_factor = (
            from_matrix(x.reshape(1, -1)) for x in (scatter.mean, scatter.triangle)
        )
        yield pa.record_batch(
            {
                "part": partition_id,
                "size": [scatter.size],
                "mean": mean,
                "triangle": r_factor,
            }
        )


def _deserialize_scatters(batches: Iterable[pa.RecordBatch]) -> Iterator[Scatter]:
    for batch in batches:
        for size, mean, flat_r_factor in zip(
            batch["size"], batch["mean"], batch["triangle"]
        ):
            r_factor = np.asarray(flat_r_factor.values).reshape(len(mean), len(mean))
            yield Scatter(size.as_py(), np.asarray(mean.values), r_factor)
