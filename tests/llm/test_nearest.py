"""Test k-means tree nearest-neighbour search against brute force."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from coldslate.llm import queries
from coldslate.llm.kmeans_tree import KMeansTree
from coldslate.llm.nearest import build_index
from coldslate.runtime import shared_folder
from tests.llm.support import VECTORS, with_clashing_columns
from tests.support.compare import make_dataframe, rows
from tests.test_retries import fail_first_attempt


def validate_and_compute_recall(
    results: list[tuple], points: np.ndarray, k: int
) -> float:
    """Assert that ranks and scores are correct, and return the mean recall@k."""
    recalls = []
    for query_id in {row[0] for row in results}:
        ranks, ids, scores = zip(*(row[1:4] for row in results if row[0] == query_id))
        exact_scores = (points * points[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert ranks == tuple(range(1, k + 1))
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        recalls.append(
            np.isin(ids, np.argsort(-exact_scores, kind="stable")[:k]).mean()
        )
    return np.mean(recalls)


def generate_clustered_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return points.astype(np.float32).astype(float)


def test_search_handles_task_retries_varying_norms_and_duplicate_skew(
    spark, as_if_large
):
    points = generate_clustered_points(3000)
    points[::3] = points[0]
    vectors = make_dataframe(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())], VECTORS
    )
    index = build_index(
        fail_first_attempt(vectors), sample_rows=1500, branching=6, leaf_sample_rows=8
    )
    results = rows(
        index.search(
            vectors.filter("vec_id % 10 = 0"), 10, 0.95, 100, block_bytes=2**16
        )
    )
    assert index.leaf_sizes.sum() == 3000 and len(results) == 3000
    assert validate_and_compute_recall(results, points, 10) >= 0.9
    assert results[0][4] < np.count_nonzero(index.leaf_sizes) / 4


def test_query_block_size_does_not_affect_results(spark):
    points = generate_clustered_points(1000)
    vectors = make_dataframe(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())], VECTORS
    )
    index = build_index(vectors, branching=6)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    assert rows(index.search(query_vectors, block_bytes=2**14)) == rows(
        index.search(query_vectors)
    )


def test_storage_scales_linearly_when_queries_probe_most_leaves(spark):
    folder = Path(urlparse(shared_folder(spark)).path)

    def measure_stored_bytes(count: int) -> int:
        points = (
            np.random.default_rng(0)
            .normal(size=(count, 32))
            .astype(np.float32)
            .astype(float)
        )
        vectors = make_dataframe(
            spark, [(n, point, 0) for n, point in enumerate(points.tolist())], VECTORS
        )
        existing_files = set(folder.rglob("*.parquet"))
        results = rows(build_index(vectors).search(vectors.filter("vec_id % 20 = 0")))
        assert validate_and_compute_recall(results, points, 20) >= 0.9
        return sum(
            file.stat().st_size
            for file in set(folder.rglob("*.parquet")) - existing_files
        )

    assert 0 < measure_stored_bytes(8000) < 4.2 * measure_stored_bytes(2000)


def test_search_handles_small_index_with_edge_case_vectors(spark):
    values = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 1.0]),
    ]
    values += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]], 5
    )
    vectors = with_clashing_columns(
        make_dataframe(spark, [*values, (None, [9.0, 9.0])], VECTORS)
    )
    results = build_index(vectors).search(vectors.filter("vec_id = 1 OR vec_id > 4"))
    assert [row[:4] for row in rows(results)] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("values", [[], [(0, [1.0], 1)]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, values):
    vectors = make_dataframe(spark, values, VECTORS)
    assert build_index(vectors).search(vectors).collect() == []


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(make_dataframe(spark, [], VECTORS))
    assert (
        index.search(make_dataframe(spark, [(0, [1.0, 2.0], 1)], VECTORS)).collect()
        == []
    )


def test_traversal_visits_every_leaf_once():
    points = generate_clustered_points(500)
    tree = KMeansTree.fit(points, branching=4, leaf_size=8, seed=1)
    leaves = np.flatnonzero(np.diff(tree.first_child) == 0)
    assert sorted(tree.best_bins_first(np.eye(16)[0])) == leaves.tolist()
    assert len(leaves) > 16 and np.isin(tree.leaves_of(points), leaves).all()


def test_nearest_embeddings_query_meets_recall_target(spark, large_folder):
    table = pq.read_table(f"{large_folder}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    results = rows(queries.nearest_embeddings(spark, large_folder))
    assert {row[0] for row in results} == set(range(0, len(points), 20))
    assert validate_and_compute_recall(results, points, 20) >= 0.9
