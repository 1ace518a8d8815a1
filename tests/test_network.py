"""Tests for the ranker's executor-side numerical code, run without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from coldslate.operators.lookup import VectorSlice
from coldslate.ranking.network import Network
from coldslate.ranking.settings import PRESETS, RankerSettings
from coldslate.ranking.task import TaskRanker

SLATES = pa.table(
    {
        "history": [["a", "b", "a"], [], ["c"], ["unknown", "b"], None],
        "item_ids": [["a", "c", "a"], ["b"], [], ["unknown"], ["c"]],
        "history_all_subcategories": [["a"], ["a", "c"], ["b"], ["unknown", "b"], []],
        "user_embedding": [
            [0.1, 0.2],
            [0.0, 0.0],
            [-0.5, 0.3],
            [0.9, 0.1],
            [0.2, -0.7],
        ],
    }
)
CLICKS = np.array([1, 0, 0, 0, 1, 0])
WEIGHTS = np.array([0.5, 0.1, 0.2, 0.6, 0.4, 0.3])


def random_ranker(settings: RankerSettings) -> TaskRanker:
    rng = np.random.default_rng(3)
    dense = {
        name: rng.normal(0, 0.5, shape)
        for name, shape in settings.tensor_shapes().items()
    }
    dense |= {
        name: abs(values) + 0.5
        for name, values in dense.items()
        if name.endswith("_var")
    }
    embedding_tables = {
        table_name: VectorSlice(pa.array(["a", "b", "c"]), rng.normal(0, 0.5, (3, dim)))
        for table_name, dim in settings.tables.items()
    }
    return TaskRanker(settings, dense, embedding_tables)


def test_cross_layer_multiplies_by_input_and_adds_residual():
    settings = RankerSettings(item_width=1, deep_layers=())
    tensors = {
        "cross1_w": [[1, 1], [0, 1]],
        "cross1_b": [0, 1],
        "out_w": [[100], [1]],
        "out_b": 0,
    }
    network = Network(
        settings, {name: np.float64(values) for name, values in tensors.items()}
    )
    assert network.logits(np.array([[1.0, 2.0]])) == [100 * 2 + 10]


@pytest.mark.parametrize("structure", ["stacked", "parallel"])
@pytest.mark.parametrize("cross_rank", [None, 2])
@pytest.mark.parametrize(
    "normalisation, training",
    [(None, True), ("layer", True), ("batch", True), ("batch", False)],
)
def test_gradients_match_finite_differences(
    structure, cross_rank, normalisation, training
):
    settings = RankerSettings(structure, 2, 1, 2, 2, cross_rank, (4, 3), normalisation)
    ranker = random_ranker(settings)
    _, gradients = ranker.differentiate(SLATES, CLICKS, WEIGHTS, training)
    assert set(gradients) == {
        name for name in ranker.tensors if not name.endswith(("mean", "var"))
    }

    def compute_perturbed_loss(name: str, index: tuple, delta: float) -> float:
        ranker.tensors[name][index] += delta
        scores, _ = ranker.differentiate(SLATES, CLICKS, WEIGHTS, training)
        ranker.tensors[name][index] -= delta
        return -WEIGHTS @ np.log(np.where(CLICKS, scores, 1 - scores))

    for name, (row_indices, values) in gradients.items():
        analytic_grad = np.zeros_like(ranker.tensors[name])
        analytic_grad[row_indices] = values
        for index in np.ndindex(analytic_grad.shape):
            numeric_grad = (
                compute_perturbed_loss(name, index, 1e-6)
                - compute_perturbed_loss(name, index, -1e-6)
            ) / 2e-6
            assert analytic_grad[index] == pytest.approx(numeric_grad, abs=1e-6), (
                name,
                index,
            )


def test_mean_pooling_includes_padding_only_when_requested():
    settings = RankerSettings(item_width=2)
    special_embeddings = {"item_pad": np.ones((1, 2)), "item_unk": np.zeros((1, 2))}
    ranker = TaskRanker(
        settings,
        special_embeddings,
        {"item": VectorSlice(pa.array(["a"]), np.array([[3, 5]]))},
    )
    histories = pa.array([["a"], [], ["a", "unknown", "a", "a"]])
    history_feature = settings.features[0]
    assert ranker.pool(history_feature, histories).tolist() == [
        [3, 5],
        [1, 1],
        [2.25, 3.75],
    ]
    assert ranker.pool(history_feature, histories, pad_to=2).tolist() == [
        [2, 3],
        [1, 1],
        [2.25, 3.75],
    ]


@pytest.mark.parametrize(
    "setting, value",
    [
        ("normalisation", "row"),
        ("structure", "ring"),
        ("deep_layers", [0]),
        ("item_width", 9000),
    ],
)
def test_invalid_settings_are_rejected(setting, value):
    with pytest.raises(ValueError):
        RankerSettings(**{setting: value})


def test_with_inputs_preserves_order_and_rejects_unknown_inputs():
    settings = RankerSettings().with_inputs("user_embedding", "item_id")
    assert [feature[:2] for feature in settings.features] == [
        ("user_embedding", 100),
        ("item_ids", 64),
    ]
    with pytest.raises(ValueError, match="unknown inputs"):
        RankerSettings().with_inputs("item_id", "shoe_size")


def test_settings_round_trip_through_json():
    assert all(
        RankerSettings.from_json(preset.to_json()) == preset
        for preset in PRESETS.values()
    )
