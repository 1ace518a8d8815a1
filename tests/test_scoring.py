"""Saved rankers produce the same scores and recommendations as the reference implementation."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from coldslate.operators.slates import first_row_per_user
from coldslate.plans import features, inputs, ranking
from coldslate.ranking.model import ModelStore
from coldslate.ranking.settings import COMPARED_MODELS, PRESETS
from tests.support.brute_force import PlainRanker, load_examples, pairwise_auc

SCORING_QUERIES = {
    "stacked": ranking.score_stacked,
    "subcategories": ranking.score_with_subcategories,
    "parallel": ranking.score_parallel,
}


def collect_sorted(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["slate_id", "pos"], ignore_index=True)


def score_all_pairs(folder: str, model: str, user_ids, item_ids) -> pd.DataFrame:
    """Score every user-item pair and rank each user's items by descending score."""
    users = (
        load_examples(folder, "test").drop_duplicates("user_id").drop(columns="item_id")
    )
    selected_users = users if user_ids is None else users[users.user_id.isin(user_ids)]
    pairs = selected_users.merge(pd.DataFrame({"item_id": item_ids}), how="cross")
    pairs["score"] = PlainRanker.load(folder, model).scores(pairs).round(12)
    pairs = pairs.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    return pairs.assign(rank=pairs.groupby("user_id").cumcount() + 1)


def assert_top_k_lists(actual: pd.DataFrame, pairs: pd.DataFrame) -> None:
    columns = ["user_id", "rank", "item_id"]
    actual = actual.sort_values(columns)
    expected = pairs[pairs["rank"] <= 20]
    assert actual[columns].values.tolist() == expected[columns].values.tolist()
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-9)


def news_ids(folder: str) -> pd.Series:
    return (
        pd.read_parquet(f"{folder}/articles.parquet")
        .query("category == 'news'")
        .item_id
    )


@pytest.mark.parametrize("model", SCORING_QUERIES)
def test_scores_match_reference(spark, odd_folder, either_scale, model):
    expected = load_examples(odd_folder, "test")
    scored = collect_sorted(SCORING_QUERIES[model](spark, odd_folder))
    columns = ["slate_id", "pos", "item_id", "click"]
    assert scored[columns].values.tolist() == expected[columns].values.tolist()
    np.testing.assert_allclose(
        scored.score, PlainRanker.load(odd_folder, model).scores(expected)
    )


def test_variants_match_reference_and_score_equal_inputs_identically(
    spark, sample_folder
):
    expected = load_examples(sample_folder, "test")
    history_keys = expected.history.map(
        lambda history: " ".join(sorted(history.split()))
    )
    scored = collect_sorted(ranking.score_ranker_variants(spark, sample_folder))
    assert set(scored.model) == {"low_rank", "unnormalised"}
    for model, group in scored.groupby("model"):
        reference = PlainRanker.load(sample_folder, model)
        np.testing.assert_allclose(group.score, reference.scores(expected))
        assert (
            group.score.groupby([history_keys.values, expected.item_id.values])
            .nunique()
            .max()
            == 1
        )


def test_side_data_gains_match_pairwise_auc_differences(spark, odd_folder):
    examples = load_examples(odd_folder, "test")
    scores = {
        model: PlainRanker.load(odd_folder, model).scores(examples)
        for model in COMPARED_MODELS
    }
    result = (
        ranking.side_data_auc_gain(spark, odd_folder).fillna({"bin_lo": -1}).collect()
    )
    assert sum(row.examples for row in result) == len(examples)
    for row in result:
        in_bin = examples.history_size.between(
            row.bin_lo, row.bin_hi, inclusive="right"
        )
        clicks = examples.click[in_bin]
        aucs = {
            model: pairwise_auc(clicks, scores[model][in_bin].round(12))
            for model in scores
        }
        assert row.auc_subcategories == pytest.approx(aucs["subcategories"])
        assert row.gain_parallel == pytest.approx(aucs["parallel"] - aucs["stacked"])


def test_pooled_embeddings_match_reference_means(spark, odd_folder, either_scale):
    pooled = collect_sorted(features.pool_embeddings(spark, odd_folder))
    vector_columns = ("history_vector", "item_vector", "subcategory_vector")
    expected = PlainRanker.load(odd_folder, "subcategories").inputs(
        load_examples(odd_folder, "test")
    )
    actual = np.hstack([np.stack(list(pooled[column])) for column in vector_columns])
    np.testing.assert_allclose(actual, expected, atol=1e-7)


@pytest.mark.parametrize(
    "damage, problem",
    [
        (lambda df: df.where("tensor != 'out_b'"), "out_b"),
        (
            lambda df: df.where("tensor != 'deep1_w' OR key != '3'"),
            "deep1_w .* 32 by 128",
        ),
        (lambda df: df.replace("item_pad", "item_padding", "tensor"), "unexpected"),
        (lambda df: df.withColumn("weights", F.slice("weights", 1, 8)), "8 wide"),
    ],
    ids=["missing tensor", "missing row", "unknown tensor", "narrow rows"],
)
def test_load_validates_tensor_shapes(spark, odd_folder, tmp_path, damage, problem):
    ranker = inputs.load_saved_ranker(spark, odd_folder, "unnormalised")
    store = ModelStore(spark, str(tmp_path))
    store.save(replace(ranker, weights=damage(ranker.weights)))
    with pytest.raises(ValueError, match=problem):
        store.load("unnormalised")


def test_save_overwrites_checkpoint_with_same_name(spark, odd_folder, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for model in ("unnormalised", "low_rank"):
        store.save(
            replace(
                inputs.load_saved_ranker(spark, odd_folder, model), name="my ranker"
            )
        )
    assert store.load("my ranker").settings == PRESETS["low_rank"]


def test_small_catalogue_uses_exact_search(spark, odd_folder, as_if_large):
    recommendations = ranking.recommend_full_catalogue(spark, odd_folder).toPandas()
    pairs = score_all_pairs(odd_folder, "unnormalised", None, news_ids(odd_folder))
    assert_top_k_lists(recommendations, pairs)


@pytest.fixture(scope="module")
def true_scores(sample_folder) -> pd.DataFrame:
    return score_all_pairs(sample_folder, "unnormalised", None, news_ids(sample_folder))


def validate_and_compute_recall(
    recommendations: pd.DataFrame, true_scores: pd.DataFrame
) -> float:
    """Assert that every user has 20 distinct, correctly scored items, and return recall@20."""
    item_counts = recommendations.groupby("user_id").item_id.nunique()
    assert item_counts.to_dict() == dict.fromkeys(true_scores.user_id, 20)
    joined = recommendations.merge(
        true_scores, on=["user_id", "item_id"], suffixes=("", "_true")
    )
    np.testing.assert_allclose(joined.score, joined.score_true, atol=1e-9)
    return (joined.rank_true <= 20).mean()


def test_approximate_catalogue_retrieval_has_high_recall(
    spark, sample_folder, true_scores
):
    recommendations = ranking.recommend_full_catalogue(spark, sample_folder).toPandas()
    assert 0.93 < validate_and_compute_recall(recommendations, true_scores) < 1
