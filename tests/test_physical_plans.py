"""Tests for physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, size, when
from coldslate.operators.cold_start import prepare_slates, preview_slates
from coldslate.operators.joins import SALT_CONFIG_KEY
from coldslate.plans import dataset, evaluation, exploration, features, inputs
from tests.support import small_log
from tests.support.compare import get_executed_plan, rows


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "query",
    [
        dataset.preview_prepared_slates,
        dataset.enrich_history,
        dataset.user_click_sequences,
        exploration.cold_start_category_sweep,
        exploration.item_cold_start_exposure,
        features.encode_tokens,
        evaluation.roc_auc,
        evaluation.pr_auc,
        evaluation.novelty,
    ],
    ids=lambda query: query.__name__,
)
def test_relational_queries_avoid_python_udfs_and_cartesian_products(
    spark, odd_folder, query
):
    plan = get_executed_plan(query(spark, odd_folder))
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


def test_slate_preparation_prunes_long_catalogue_text_columns(spark, odd_folder):
    plan = get_executed_plan(inputs.load_prepared_slates(spark, odd_folder))
    assert (
        "struct<item_id:string,category:string,subcategory:string,title:string>" in plan
    )


def test_category_filter_is_pushed_down_to_scan(spark, odd_folder):
    assert "EqualTo(category,news)" in get_executed_plan(
        dataset.restrict_history(spark, odd_folder)
    )


def large_log(spark, num_slates: int) -> DataFrame:
    """Build a skewed slate log in which one item accounts for most tokens."""
    return spark.range(num_slates).selectExpr(
        "id * 7 AS slate_id",
        "string(id) AS user_id",
        "'unknown' AS shown_at",
        "concat(repeat('N1 ', 20), id) AS history",
        "'N1-0 N2-1' AS impressions",
    )


def test_prepare_slates_shuffles_large_log_once(spark):
    plan = get_executed_plan(
        prepare_slates(large_log(spark, 10**10), small_log.catalogue(spark))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_first" in plan.partition("Exchange hashpartitioning")[2]


def test_aqe_splits_skewed_salted_partitions_at_high_parallelism(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "128",
            SALT_CONFIG_KEY: "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    prepared_df = prepare_slates(large_log(spark, 5000), small_log.catalogue(spark))
    total_df = prepared_df.agg(F.sum(size("history")))
    assert total_df.collect() == [(100_000,)]
    assert "skew=true" in get_executed_plan(total_df)


def test_small_log_uses_semi_join_instead_of_salting_when_broadcast_is_disabled(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = small_log.raw_slates(spark)
    catalogue_df = small_log.catalogue(spark)
    for slates_df in (
        prepare_slates(raw_df, catalogue_df),
        preview_slates(raw_df, catalogue_df),
    ):
        assert "LeftSemi" in get_executed_plan(
            slates_df
        ) and "salt" not in get_executed_plan(slates_df)


def test_preview_does_not_evaluate_histories_of_later_slates(spark):
    log_df = large_log(spark, 100_000)
    failing_history_col = when(col("slate_id") < 30_000, col("history")).otherwise(
        raise_error("too far")
    )
    user_id_col = when(col("slate_id") > 60, col("user_id"))
    raw_df = log_df.withColumns(
        {"history": failing_history_col, "user_id": user_id_col}
    )
    preview_df = preview_slates(raw_df, small_log.catalogue(spark), size=3)
    assert rows(preview_df, "slate_id") == [(63,), (70,), (77,)]


@pytest.mark.parametrize(
    "query", [evaluation.top_k_per_user, exploration.item_popularity]
)
def test_per_user_limits_apply_before_shuffle(spark, odd_folder, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, odd_folder))
    )


def test_score_metrics_do_not_read_histories(spark, odd_folder):
    assert "history" not in get_executed_plan(evaluation.roc_auc(spark, odd_folder))
