"""Test the affinity graph and its spectral layout against dense NumPy implementations."""

import numpy as np

from coldslate.embeddings.affinity import build_affinity_graph
from coldslate.embeddings.spectral import compute_spectral_layout
from coldslate.schemas import ITEM_VECTORS
from tests.support.brute_force import normalise_rows
from tests.support.compare import make_dataframe, rows


def plain_scales(distances: np.ndarray) -> tuple[float, float]:
    nearest = min(distances[distances > 0], default=0)
    low = distances.sum() / 15_000
    high = 10 * distances.sum()
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        meets_target = np.exp(
            -np.maximum(distances - nearest, 0) / mid
        ).sum() >= np.log2(15)
        low, high = (low, mid) if meets_target else (mid, high)
    return nearest, high


def assert_affinity_graph_matches(graph_df, ids: list[str], vectors) -> None:
    distances = 1 - normalise_rows(vectors) @ normalise_rows(vectors).T
    distances[distances < 1e-6] = 0
    np.fill_diagonal(distances, np.inf)
    graph = graph_df.toPandas().sort_values(["item_id", "distance", "neighbour_id"])
    assert graph["rank"].tolist() == list(range(1, 15)) * len(ids)
    src, dst = (
        graph[name].map(ids.index).values for name in ("item_id", "neighbour_id")
    )
    edge_distances = distances[src, dst]
    assert (edge_distances <= np.sort(distances)[src, 13] + 1e-9).mean() > 0.97

    scales = np.repeat(
        list(map(plain_scales, edge_distances.reshape(-1, 14))), 14, axis=0
    )
    weights = np.zeros_like(distances)
    weights[src, dst] = np.exp(
        -np.maximum(edge_distances - scales[:, 0], 0) / scales[:, 1].clip(1e-300)
    )
    fuzzy_union = weights + weights.T - weights * weights.T
    expected = np.column_stack(
        [edge_distances, scales, weights[src, dst], fuzzy_union[src, dst]]
    )
    columns = ["distance", "nearest", "bandwidth", "weight", "affinity"]
    assert list(graph) == ["item_id", "rank", "neighbour_id", *columns]
    np.testing.assert_allclose(graph[columns], expected, atol=1e-8)


def test_graph_handles_duplicate_scaled_and_zero_vectors(spark, as_if_large):
    vectors = np.float32(np.random.default_rng(0).normal(size=(70, 5)))
    vectors[:20] = vectors[0] * np.arange(1, 21)[:, None]
    vectors[20:26] = vectors[20]
    ids = [f"N{i}" for i in range(70)]
    df = make_dataframe(spark, [*zip(ids, vectors), ("zero", [0] * 5)], ITEM_VECTORS)
    assert_affinity_graph_matches(build_affinity_graph(df), ids, vectors)


def test_graph_is_empty_with_too_few_items(spark):
    df = make_dataframe(spark, [(f"N{i}", [1, i]) for i in range(14)], ITEM_VECTORS)
    assert build_affinity_graph(df).collect() == []


def test_power_iteration_finds_leading_eigenvectors(spark, as_if_large):
    rng, size = np.random.default_rng(1), 45
    clusters = np.arange(size) % 3
    affinity = np.triu(
        rng.random((size, size)) * np.where(clusters[:, None] == clusters, 1, 0.01), 1
    )
    affinity += affinity.T
    edges = [
        (f"N{a:02}", f"N{b:02}", affinity[a, b]) for a, b in zip(*np.nonzero(affinity))
    ]
    edges = make_dataframe(
        spark, edges, "item_id string, neighbour_id string, affinity double"
    )
    initial_layout = [(f"N{i:02}", *rng.normal(size=2)) for i in range(size)]
    layout_df = compute_spectral_layout(
        edges,
        make_dataframe(spark, initial_layout, "item_id string, x double, y double"),
        4,
        5,
    )

    sqrt_degrees = np.sqrt(affinity.sum(axis=1) / affinity.sum())
    actual = np.array([point[1:] for point in rows(layout_df)]) * sqrt_degrees[:, None]
    expected = np.linalg.eigh(
        affinity / np.outer(sqrt_degrees, sqrt_degrees)
    ).eigenvectors[:, -3:-1]
    np.testing.assert_allclose(np.linalg.svd(expected.T @ actual).S, 1, atol=1e-4)
