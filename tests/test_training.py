"""Rankers reproducibly learn a synthetic signal, and fine-tuning steps are exact and resumable."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, reverse

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.evaluation.scores import roc_auc
from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.cold_start import prepare_slates
from coldslate.operators.examples import build_examples
from coldslate.plans import inputs, ranking
from coldslate.ranking.fine_tuning import fine_tune
from coldslate.ranking.settings import RankerSettings
from coldslate.runtime import checkpoint, map_concurrently
from coldslate.schemas import CATALOGUE, ITEM_VECTORS, RAW_SLATES
from tests.support import planted_log
from tests.support.brute_force import PlainRanker, load_examples
from tests.support.compare import assert_same_rows, make_dataframe, rows

SMALL_MODEL_SETTINGS = {
    "item_width": 8,
    "deep_layers": (32, 16),
    "normalisation": "batch",
}
MODELS = {
    "plain": RankerSettings(**SMALL_MODEL_SETTINGS),
    "topics": RankerSettings(**SMALL_MODEL_SETTINGS, subcategory_width=4),
    "towers": RankerSettings(
        **SMALL_MODEL_SETTINGS,
        structure="parallel",
        user_vector_width=planted_log.TOPICS,
    ),
    "no_history": RankerSettings(**SMALL_MODEL_SETTINGS).with_inputs(
        "history_all_subcategories", "history_all_categories", "item_id"
    ),
}


@pytest.fixture(scope="module")
def planted(spark):
    """Return vocabularies, train slates and test slates, using one-hot topics as item vectors."""
    catalogue = planted_log.catalogue(spark)
    one_hot = np.eye(planted_log.TOPICS)
    vectors = [
        (item, one_hot[planted_log.topic_of(item)])
        for (item,) in rows(catalogue, "item_id")
    ]

    def make_slates(count: int, seed: int):
        prepared = prepare_slates(planted_log.raw_slates(spark, count, seed), catalogue)
        vectors_df = make_dataframe(spark, vectors, ITEM_VECTORS)
        return checkpoint(
            with_user_vectors(prepared, vectors_df, width=planted_log.TOPICS)
        )

    return (
        build_vocabularies(catalogue),
        make_slates(3000, seed=1),
        make_slates(600, seed=2),
    )


def test_training_on_edge_case_rows_scores_every_test_example(spark, odd_folder):
    queries = [
        ranking.train_stacked_ranker,
        ranking.train_subcategory_ranker,
        ranking.train_parallel_ranker,
        ranking.train_sparse_forest,
    ]
    columns = ["slate_id", "pos", "item_id", "click"]
    expected = load_examples(odd_folder, "test")[columns].values.tolist()
    results = map_concurrently(
        spark, lambda query: query(spark, odd_folder).toPandas(), queries
    )
    for query, scored in zip(queries, results):
        assert sorted(scored[columns].values.tolist()) == expected, query.__name__
        assert scored.score.between(0, 1).all(), query.__name__
        assert scored.score.nunique() > 1, query.__name__


def test_trained_models_beat_random_baseline_on_large_dataset(spark, large_folder):
    min_aucs = {
        ranking.train_stacked_ranker: 0.55,
        ranking.train_subcategory_ranker: 0.55,
        ranking.train_parallel_ranker: 0.55,
        ranking.train_sparse_forest: 0.52,
    }
    assert (
        build_examples(
            inputs.load_prepared_slates(spark, large_folder, "train")
        ).count()
        >= 100_000
    )
    aucs = map_concurrently(
        spark, lambda query: roc_auc(query(spark, large_folder)).first().auc, min_aucs
    )
    for (query, min_auc), auc in zip(min_aucs.items(), aucs):
        assert auc > min_auc, query.__name__


def test_side_data_alone_predicts_which_users_click_each_item(spark, large_folder):
    scored = ranking.train_side_data_rankers(spark, large_folder)
    for examples in (scored, scored.where("history_size = 0")):
        assert (
            rows(roc_auc(examples, ["model"]).selectExpr("auc > 0.55")) == [(True,)] * 2
        )
    pair_count = "clicks * (examples - clicks)"
    item_aucs = roc_auc(scored, ["model", "item_id"]).groupBy("model")
    weighted_aucs = dict(
        rows(item_aucs.agg(expr(f"sum(auc * {pair_count}) / sum({pair_count})")))
    )
    assert min(weighted_aucs.values()) > 0.6


def test_training_progress_covers_every_example_in_each_epoch(spark, sample_folder):
    progress = (
        ranking.ranker_training_progress(spark, sample_folder)
        .orderBy("epoch")
        .toPandas()
    )
    assert (
        progress.examples.tolist() == [len(load_examples(sample_folder, "train"))] * 3
    )
    assert (progress.tp + progress.fn).tolist() == pytest.approx(progress.examples / 2)
    assert progress.pr_auc[2] > progress.pr_auc[0]


def read_epoch(folder: Path, epoch: int, column: str) -> dict[str, np.ndarray]:
    """Load one column of an epoch checkpoint, keyed by the tensor names PlainRanker uses."""
    saved = pd.read_parquet(max(folder.glob(f"epoch={epoch}/v*")) / "weights")
    items = saved[saved.tensor == "item_table"]
    dense = saved[saved.tensor != "item_table"]
    by_tensor = dense.sort_values("key", key=lambda keys: keys.astype(int)).groupby(
        "tensor"
    )
    tensors = {tensor: np.stack(list(group[column])) for tensor, group in by_tensor}
    return tensors | {
        f"item {key}": row[None] for key, row in zip(items.key, items[column])
    }


@pytest.fixture
def tune(spark, odd_folder, tmp_path):
    ranker = inputs.load_saved_ranker(spark, odd_folder, "unnormalised")
    slates = inputs.load_prepared_slates(spark, odd_folder)
    return lambda epochs: fine_tune(ranker, slates, str(tmp_path), epochs)[1]


def test_each_epoch_is_one_full_batch_adagrad_step(
    tune, odd_folder, tmp_path, as_if_large
):
    losses = rows(tune(2))
    splits = [load_examples(odd_folder, split) for split in ("train", "test")]
    models = [PlainRanker.load(odd_folder, "unnormalised")]
    models += [
        PlainRanker("tuned", read_epoch(tmp_path, epoch, "weights")) for epoch in (1, 2)
    ]
    for epoch, model in enumerate(models):
        assert losses[epoch] == pytest.approx(
            (epoch, *map(model.balanced_loss, splits))
        )

    def estimate_gradient(model: PlainRanker, name: str) -> float:
        perturbation = np.zeros_like(model.tensors[name])
        perturbation[0, 0] = 1e-6
        model_plus, model_minus = (
            PlainRanker("nudged", model.tensors | {name: model.tensors[name] + delta})
            for delta in (perturbation, -perturbation)
        )
        return (
            model_plus.balanced_loss(splits[0]) - model_minus.balanced_loss(splits[0])
        ) / 2e-6

    for name in (
        "item N1",
        "item_pad",
        "item_unk",
        "cross1_w",
        "deep1_w",
        "deep2_b",
        "out_b",
    ):
        accumulator = 0.1
        for before, after in zip(models, models[1:]):
            gradient = estimate_gradient(before, name)
            accumulator += gradient**2
            step = before.tensors[name][0, 0] - after.tensors[name][0, 0]
            assert step == pytest.approx(
                0.1 * gradient / accumulator**0.5, abs=1e-8
            ), name


def test_resumed_run_matches_losses_of_uninterrupted_run(
    spark, tune, odd_folder, tmp_path
):
    tune(1)
    (tmp_path / "epoch=2" / "v000001" / "weights").mkdir(parents=True)
    assert_same_rows(tune(3), ranking.resume_ranker_training(spark, odd_folder))
    assert [path.name for path in (tmp_path / "epoch=1").glob("v*")] == ["v000001"]


def test_changed_slates_or_initial_weights_do_not_resume_previous_run(
    spark, odd_folder, tmp_path
):
    ranker = inputs.load_saved_ranker(spark, odd_folder, "unnormalised")
    slates = checkpoint(inputs.load_prepared_slates(spark, odd_folder))
    modified_ranker = replace(
        ranker, weights=ranker.weights.withColumn("weights", reverse("weights"))
    )
    runs = [
        (ranker, slates),
        (ranker, slates.where("slate_id % 2 = 0")),
        (modified_ranker, slates),
    ]
    losses = [
        tuple(rows(fine_tune(*run, str(tmp_path), epochs=1)[1]))
        for run in [*runs, runs[0]]
    ]
    assert len({run_losses[0] for run_losses in losses}) == 3
    assert losses[3][1] == pytest.approx(losses[0][1])
