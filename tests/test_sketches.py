"""Approximate results match the exact results within their error bounds."""

import pytest

from coldslate.evaluation import scores
from coldslate.evaluation.scores import approx_roc_auc, roc_auc
from coldslate.operators import sketches
from coldslate.plans import evaluation, exploration
from coldslate.plans.evaluation_sql import ROC_AUC, TRIAL_CTES
from coldslate.plans.inputs_sql import RAW_CTES
from tests.support.compare import rows, run_sql


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_sizes_within_rank_error(spark, folder):
    sizes = run_sql(f"WITH {TRIAL_CTES} SELECT history_size FROM trial", folder)[
        0
    ].to_numpy()
    estimates = dict(rows(evaluation.approx_history_quantiles(spark, folder)))
    assert list(estimates) == [20, 40, 60, 80, 100]
    assert estimates[100] == sizes.max()
    for percentile, size in estimates.items():
        assert size in sizes
        assert (sizes < size).sum() <= (percentile / 100 + 0.001) * len(sizes) + 1
        assert (sizes <= size).sum() >= (percentile / 100 - 0.001) * len(sizes) - 1


def test_approx_auc_is_accurate_for_scores_concentrated_in_one_bucket(spark, folder):
    exact = sorted(tuple(row.values()) for row in run_sql(ROC_AUC, folder).to_pylist())
    estimates = rows(evaluation.approx_roc_auc(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, auc) in zip(estimates, exact):
        assert estimate == (None if auc is None else pytest.approx(auc, rel=0.002))


def test_approx_auc_uses_histogram_for_uniform_scores(spark):
    scored = spark.range(50_000).selectExpr(
        "rand(1) AS score", "int(rand(2) < score) AS click"
    )
    estimate = approx_roc_auc(scored).first().auc
    exact = roc_auc(scored).first().auc
    assert 0 < abs(estimate - exact) < 1e-4


def test_approx_auc_refines_dense_buckets_without_sorting(spark, monkeypatch):
    scored = spark.range(60_000).selectExpr(
        "nullif(id % 2, 0) AS model",
        "rand(1) AS chance",
        "int(rand(2) < chance) AS click",
        "0.5 + chance * IF(id % 99 = 0, 1e-4, IF(id % 2 = 0, 1e-10, 0.4)) AS score",
    )
    exact = rows(roc_auc(scored, ["model"]))
    monkeypatch.delattr(scores, "cut_into_ranges")
    for estimate, expected in zip(
        rows(approx_roc_auc(scored, ["model"])), exact, strict=True
    ):
        assert (
            estimate[:3] == expected[:3]
            and 0 < abs(estimate[3] / expected[3] - 1) < 0.002
        )


def test_approx_item_overlap_on_raw_logs(spark, folder):
    query = f"""WITH {RAW_CTES}
        SELECT split, item_id FROM read_items UNION SELECT split, item_id FROM shown_items"""
    split_ids = run_sql(query, folder).to_pandas().groupby("split").item_id.agg(set)
    id_sets = {
        **split_ids,
        "either": split_ids.train | split_ids.test,
        "both": split_ids.train & split_ids.test,
    }
    estimates = dict(rows(exploration.approx_item_overlap(spark, folder)))
    assert estimates == pytest.approx(
        {name: len(ids) for name, ids in id_sets.items()}, rel=0.05
    )


def test_approx_item_overlap_above_sketch_capacity(spark):
    raw = spark.range(300_000).selectExpr(
        "IF(id < 200000, 'train', 'test') AS split",
        "string(IF(id < 200000, id, id - 50000)) AS history",
        "string(NULL) AS impressions",
    )
    expected = {"train": 200_000, "test": 100_000, "either": 250_000, "both": 50_000}
    assert dict(rows(sketches.approx_item_overlap(raw))) == pytest.approx(
        expected, rel=0.05
    )
    assert set(rows(sketches.approx_item_overlap(raw.where("false")), "estimate")) == {
        (0,)
    }


def assert_heavy_hitters(estimates: dict, counts: dict) -> None:
    total = sum(counts.values())
    assert {item for item, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert counts[item] >= 0.0005 * total >= abs(estimate - counts[item])


def test_approx_popular_items_on_raw_log(spark, folder):
    read_items = run_sql(
        f"WITH {RAW_CTES} SELECT item_id FROM read_items WHERE split = 'train'", folder
    )
    counts = read_items.to_pandas().item_id.value_counts().to_dict()
    assert_heavy_hitters(
        dict(rows(exploration.approx_popular_items(spark, folder))), counts
    )


def test_approx_popular_items_when_long_tail_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 997 = 1 OR id % 1999 = 1 THEN 'edge' END"
    raw = spark.range(200_000).selectExpr(
        "id AS slate_id",
        "'U1' AS user_id",
        f"coalesce({item_expr}, string(id)) AS history",
    )
    counts = raw.toPandas().history.value_counts().to_dict()
    estimates = dict(rows(sketches.approx_popular_items(raw)))
    assert set(estimates) == {"hot", "edge"}
    assert_heavy_hitters(estimates, counts)
