"""Assign rows to the nearest of a bounded set of centroids to narrow the search space."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from coldslate.functions.batches import from_matrix, to_matrix

# Centroids are broadcast, so their number is capped.
MAX_CENTROIDS = 32_768

# Maximum number of distances a task holds in memory at once.
MAX_DISTANCES_PER_BATCH = 2**22


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    distances = np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(
        axis=1, kind="stable"
    )
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def with_nearest_centroids(
    df: DataFrame, column: str, centroids: np.ndarray, k: int = 1
) -> DataFrame:
    """Add a ``centres`` column with the :func:`nearest_centroids` of the vector in ``column``."""
    if len(centroids) > MAX_CENTROIDS:
        raise ValueError(f"at most {MAX_CENTROIDS} centres can be broadcast")
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)
    chunk_size = MAX_DISTANCES_PER_BATCH // max(len(centroids), 1)
    dim = centroids.shape[1]

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                nearest = nearest_centroids(
                    to_matrix(chunk[column], dim), centroids_bc.value, k
                )
                yield chunk.append_column("centres", from_matrix(nearest))

    schema = StructType([*df.schema, StructField("centres", ArrayType(IntegerType()))])
    return df.mapInArrow(assign_centroids, schema)
