"""Coarse quantisation and product quantisation of item vectors (Jégou et al., 2011)."""

from dataclasses import dataclass

import numpy as np

from coldslate.functions.batches import sum_rows

# A code uses one byte per subspace, so it packs into a single 64-bit integer.
SUBSPACES, CODEWORDS = 8, 256

CLUSTERING_STEPS = 8
POINTS_PER_BATCH = 1024


@dataclass(frozen=True)
class Quantiser:
    """Coarse cell ``centres`` and PQ ``codebooks`` indexed by subspace, codeword and axis.

    Axes are ordered by descending variance and assigned to subspaces round-robin to balance it.
    """

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int) -> "Quantiser":
        """Fit on a non-empty, randomly ordered sample whose width is a multiple of ``SUBSPACES``."""
        codebooks = [
            _fit_kmeans(subvectors, CODEWORDS)
            for subvectors in _split_subspaces(sample)
        ]
        return cls(_fit_kmeans(sample, cells), np.stack(codebooks))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's coarse cell and PQ code."""
        codewords = np.column_stack(
            list(map(_assign_clusters, _split_subspaces(vectors), self.codebooks))
        )
        return (
            _assign_clusters(vectors, self.centres),
            codewords.astype(np.uint8).view(np.int64)[:, 0],
        )

    def estimate(self, query: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Estimate the query's inner product with each encoded vector using one lookup per byte."""
        lookup_tables = np.einsum(
            "swa,as->sw", self.codebooks, query.reshape(-1, SUBSPACES)
        )
        codewords = np.ascontiguousarray(codes).view(np.uint8).reshape(-1, SUBSPACES)
        return lookup_tables[np.arange(SUBSPACES), codewords].sum(axis=1)


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return [vectors[:, offset::SUBSPACES] for offset in range(SUBSPACES)]


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    batches = np.split(points, range(POINTS_PER_BATCH, len(points), POINTS_PER_BATCH))
    return np.concatenate(
        [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points. Empty clusters keep their centre."""
    centres = points[np.arange(num_clusters) % len(points)]
    for _ in range(CLUSTERING_STEPS):
        assignments = _assign_clusters(points, centres)
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        sums = sum_rows(points, np.arange(len(points)), assignments, num_clusters)
        centres = np.where(sizes > 0, sums / sizes.clip(1), centres)
    return centres
