"""Tests comparing two-stage recommendations with brute-force scoring of all user-item pairs."""

import numpy as np
import pandas as pd
import pytest

from coldslate.jobs.retrieve import store_index, store_recommendations
from coldslate.jobs.workspace import Workspace
from coldslate.operators.catalogue import main_catalogue
from coldslate.operators.slates import first_row_per_user
from coldslate.plans import inputs, ranking
from coldslate.ranking.quantiser import Quantiser
from coldslate.ranking.retrieval import IndexSettings
from coldslate.runtime import checkpoint
from tests.support.brute_force import PlainRanker, load_examples
from tests.support.compare import make_dataframe, rows


def validate_and_compute_recall(
    recs_pdf: pd.DataFrame, data_dir: str, model_name: str, k: int, shortlist: int
) -> float:
    """Validate all recommendation lists, then check scores and return recall@k for 150 users."""
    users_pdf = (
        load_examples(data_dir, "test")
        .drop_duplicates("user_id")
        .drop(columns="item_id")
    )
    items_pdf = pd.read_parquet(f"{data_dir}/articles.parquet").query(
        "category == 'news'"
    )[["item_id"]]
    sorted_pdf = recs_pdf.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert sorted_pdf["rank"].tolist() == list(
        range(1, min(k, len(items_pdf)) + 1)
    ) * len(users_pdf)
    assert set(recs_pdf.user_id) == set(users_pdf.user_id)
    assert not recs_pdf.duplicated(["user_id", "item_id"]).any()
    assert (recs_pdf.shortlisted == min(shortlist, len(items_pdf))).all()

    pairs_pdf = users_pdf[:150].merge(items_pdf, how="cross")
    pairs_pdf["truth"] = PlainRanker.load(data_dir, model_name).scores(pairs_pdf)
    pairs_pdf["bar"] = pairs_pdf.groupby("user_id").truth.transform(
        lambda scores: scores.nlargest(k).min()
    )
    matched_pdf = recs_pdf.merge(pairs_pdf)
    np.testing.assert_allclose(matched_pdf.score, matched_pdf.truth, atol=1e-6)
    return (matched_pdf.truth >= matched_pdf.bar - 1e-9).mean()


def test_shortlist_of_50_achieves_high_recall_at_20(spark, sample_folder):
    recs_pdf = ranking.retrieve_and_rerank(spark, sample_folder).toPandas()
    assert list(recs_pdf) == ["user_id", "rank", "item_id", "score", "shortlisted"]
    assert (
        validate_and_compute_recall(
            recs_pdf, sample_folder, "parallel", k=20, shortlist=50
        )
        > 0.97
    )


def test_retrieval_handles_edge_case_rows_without_broadcast(
    spark, odd_folder, as_if_large
):
    recs_pdf = ranking.retrieve_and_rerank(spark, odd_folder).toPandas()
    assert (
        validate_and_compute_recall(
            recs_pdf, odd_folder, "parallel", k=20, shortlist=50
        )
        > 0.97
    )


def test_retrieval_distils_stacked_ranker_and_reports_cost(
    spark, sample_folder, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    ranker = inputs.load_saved_ranker(spark, sample_folder, "low_rank")
    users_df = checkpoint(
        first_row_per_user(inputs.load_prepared_slates(spark, sample_folder))
    )
    items_df = main_catalogue(inputs.articles(spark, sample_folder))
    settings = IndexSettings(k=5, shortlist=12)
    store_index(
        workspace, ranker, users_df.where("split = 'train'"), items_df, [], settings
    )
    recs_pdf = store_recommendations(
        workspace, ranker, users_df.where("split = 'test'")
    ).toPandas()
    recall = validate_and_compute_recall(
        recs_pdf, sample_folder, "low_rank", k=5, shortlist=12
    )

    report = workspace.table("retrieval_report_low_rank").read().first()
    assert report.scored_share == pytest.approx(12 / items_df.count())
    assert recall > 0.9 and report.audited_recall == pytest.approx(recall, abs=0.05)


@pytest.mark.parametrize("items", [[], ["N1", "unknown"]])
def test_index_builds_without_training_users(spark, odd_folder, tmp_path, items):
    workspace = Workspace(spark, str(tmp_path))
    ranker = inputs.load_saved_ranker(spark, odd_folder, "unnormalised")
    users_df = make_dataframe(
        spark, [("U1", [])], "user_id string, history array<string>"
    )
    store_index(
        workspace,
        ranker,
        users_df.limit(0),
        make_dataframe(spark, zip(items), "item_id string"),
        [],
    )
    assert rows(store_recommendations(workspace, ranker, users_df), "item_id") == list(
        zip(items)
    )


def test_quantised_codes_approximate_inner_products():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)) * 0.7 ** np.arange(32)
    query = rng.normal(size=32)
    quantiser = Quantiser.fit(vectors[:2000], cells=10)
    cells, codes = quantiser.encode(vectors[2000:])
    exact_scores = vectors[2000:] @ query
    assert (
        quantiser.estimate(query, codes) - exact_scores
    ).std() < 0.06 * exact_scores.std()
    distances = np.linalg.norm(vectors[2000:, None] - quantiser.centres, axis=2)
    assert (cells == distances.argmin(axis=1)).all()
