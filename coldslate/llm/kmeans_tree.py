"""A hierarchical k-means tree with best-bin-first traversal (after Muja and Lowe, 2014)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from coldslate.llm.arrays import find_runs

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from root 0, so siblings are contiguous.

    The children of a node are ``range(first_child[node], first_child[node + 1])``. ``reach``
    estimates how much higher a node's best leaf scores than its centroid for a unit query.
    """

    centres: np.ndarray
    first_child: np.ndarray
    reach: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split the sample until each leaf holds about ``leaf_size`` points or only duplicates."""
        rng = np.random.default_rng(seed)
        centroids = [sample.sum(axis=0) / max(len(sample), 1)]
        first_child = []
        queue = deque([np.arange(len(sample))])
        while queue:
            members = queue.popleft()
            first_child.append(len(centroids))
            num_clusters = min(branching, round(len(members) / leaf_size))
            labels = (
                _run_kmeans(sample[members], num_clusters, rng)
                if num_clusters > 1
                else np.zeros(1)
            )
            if len(unique_labels := np.unique(labels)) > 1:
                clusters = [members[labels == label] for label in unique_labels]
                queue.extend(clusters)
                centroids.extend(sample[cluster].mean(axis=0) for cluster in clusters)
        centroids, first_child = np.array(centroids), np.array(
            [*first_child, len(centroids)]
        )
        return cls(
            centroids, first_child, _estimate_subtree_max(centroids, first_child)
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at each level."""
        nodes = np.zeros(len(points), np.int32)
        active = np.arange(len(points))
        while len(active := active[np.diff(self.first_child)[nodes[active]] > 0]):
            active = active[np.argsort(nodes[active], kind="stable")]
            for start, size in zip(*find_runs(nodes[active])):
                rows = active[start : start + size]
                low, high = self.first_child[nodes[rows[0]] : nodes[rows[0]] + 2]
                nodes[rows] = low + _find_nearest_centroids(
                    points[rows], self.centres[low:high]
                )
        return nodes

    def best_bins_first(self, unit_query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited nodes."""
        queue = [(0.0, 0)]
        first_child = self.first_child.item
        while queue:
            _, node = heapq.heappop(queue)
            low = first_child(node)
            high = first_child(node + 1)
            if low == high:
                yield node
                continue
            scores = self.centres[low:high] @ unit_query + self.reach[low:high]
            for branch in zip((-scores).tolist(), range(low, high)):
                heapq.heappush(queue, branch)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation and return each point's cluster label."""
    centroids = [points[rng.integers(len(points))]]
    sq_distances = np.inf
    while len(centroids) < num_clusters:
        sq_distances = np.minimum(
            sq_distances, np.square(points - centroids[-1]).sum(axis=1)
        )
        if not 0 < sq_distances.sum() < np.inf:
            break
        centroids.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
    labels = _find_nearest_centroids(points, np.array(centroids))
    for _ in range(LLOYD_ITERATIONS):
        membership = labels == np.unique(labels)[:, None]
        prev_labels = labels
        labels = _find_nearest_centroids(
            points, membership @ points / membership.sum(axis=1, keepdims=True)
        )
        if (labels == prev_labels).all():
            break
    return labels


def _estimate_subtree_max(centroids: np.ndarray, first_child: np.ndarray) -> np.ndarray:
    """Estimate each node's maximum leaf score gain, assuming normally distributed centroids."""
    leaf_counts = (np.diff(first_child) == 0).astype(float)
    variances = np.zeros(len(centroids))
    for node in np.flatnonzero(leaf_counts == 0)[::-1]:
        children = slice(first_child[node], first_child[node + 1])
        sq_distances = np.square(centroids[children] - centroids[node]).sum(axis=1)
        leaf_counts[node] = leaf_counts[children].sum()
        variances[node] = (
            (variances[children] + sq_distances)
            @ leaf_counts[children]
            / leaf_counts[node]
        )
    return np.sqrt(2 * np.log(leaf_counts) * variances / centroids.shape[1])
