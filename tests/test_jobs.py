"""Tests that jobs write the expected outputs and resume or rerun cleanly after a failure."""

import csv
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from coldslate import cli
from coldslate.jobs import intake
from coldslate.jobs.workspace import Workspace
from coldslate.plans import inputs, ranking
from coldslate.plans.exploration_sql import DATASET_REPORT
from coldslate.ranking.settings import COMPARED_MODELS
from coldslate.runtime import map_concurrently
from coldslate.sources.store import COMPLETION_MARKER
from tests.support.brute_force import load_examples
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.odd_tables import write_raw_text


def complete_versions(root: Path) -> set[str]:
    return {
        str(marker.parent.relative_to(root)) for marker in root.rglob(COMPLETION_MARKER)
    }


def output_names(versions: set[str]) -> set[str]:
    return {version.rpartition("/")[0] for version in versions}


def test_ingestion_keeps_valid_slates_and_quarantines_invalid_lines(
    spark, odd_folder, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    lines_df = inputs.table(spark, odd_folder, "slate_lines")
    intake.ingest_lines(workspace, lines_df)
    valid_df = workspace.table("ingested_slates").read()
    quarantine_df = workspace.table("quarantine").read()
    assert (
        valid_df.count()
        == valid_df.select("slate_id").distinct().count()
        == lines_df.count() - quarantine_df.count()
    )
    assert (
        dict(valid_df.dtypes)["impressions"]
        == "array<struct<item_id:string,click:int>>"
    )
    assert set(rows(quarantine_df, "status")) == {
        ("field_count",),
        ("bad_id",),
        ("repeat",),
    }
    assert set(rows(quarantine_df, "line_id", "raw_line")) < set(rows(lines_df))


def test_catalogue_merge_is_idempotent_and_atomic(spark, odd_folder, tmp_path):
    store = intake.CatalogueStore(spark, str(tmp_path))
    articles_df = inputs.articles(spark, odd_folder)
    updates_df = inputs.table(spark, odd_folder, "articles_later")
    store.publish(articles_df)
    with pytest.raises(PySparkException, match="stopped"):
        store.merge(updates_df.withColumn("url", raise_error("stopped").cast("string")))
    assert_same_rows(store.articles(), articles_df)

    merged_df = store.merge(updates_df).drop("outcome")
    assert set(rows(store.merge(updates_df), "outcome")) == {("unchanged",)}
    assert_same_rows(store.articles(), merged_df)
    assert_same_rows(store.main(), merged_df.filter("category = 'news'"))


def test_new_seed_recomputes_dependent_outputs_and_overwrite_recomputes_all(
    spark, odd_folder, tmp_path
):
    def run_and_get_new_outputs(*options: str) -> set[str]:
        existing_versions = complete_versions(tmp_path)
        cli.main(
            [
                "evaluate",
                str(tmp_path),
                "--tables",
                odd_folder,
                "--models=low_rank",
                *options,
            ]
        )
        return output_names(complete_versions(tmp_path) - existing_versions)

    all_outputs = run_and_get_new_outputs()
    assert run_and_get_new_outputs() == set()
    seed_dependent = {
        name
        for name in all_outputs
        if name.startswith(("sampled", "recommend", "report"))
    }
    assert run_and_get_new_outputs("--seed", "7") == seed_dependent
    assert run_and_get_new_outputs("--overwrite") == all_outputs


def test_reports_handle_edge_case_rows_and_empty_user_sample(spark, odd_folder):
    num_examples = len(load_examples(odd_folder, "test"))
    expected = [(model, num_examples, 0, None) for model in sorted(COMPARED_MODELS)]
    queries = [ranking.raw_logs_to_ranker_report, ranking.train_and_evaluate_rankers]
    for report_df in map_concurrently(
        spark, lambda query: query(spark, odd_folder), queries
    ):
        overall_df = report_df.filter("bin = -1 AND auc BETWEEN 0 AND 1")
        assert rows(overall_df, "model", "examples", "users", "novelty") == expected


def test_cli_runs_end_to_end_from_text_files_to_recommendations(
    spark, odd_folder, tmp_path
):
    workspace_dir = str(tmp_path / "workspace")
    tables_by_flag = {
        "--train": "slates_train",
        "--test": "slates_test",
        "--catalogue": "articles",
    }
    options = [
        f"{flag}={write_raw_text(odd_folder, tables_by_flag[flag], tmp_path)}"
        for flag in tables_by_flag
    ]
    cli.main(["prepare", workspace_dir, *options])
    cli.main(["explore", workspace_dir])
    cli.main(
        [
            "represent",
            workspace_dir,
            "--vectors",
            f"{odd_folder}/pretrained_vectors.parquet",
        ]
    )
    cli.main(
        [
            "train",
            workspace_dir,
            "--epochs",
            "2",
            "--models",
            "low_rank",
            "--sample",
            "1",
            "0.5",
        ]
    )

    workspace = Workspace(spark, workspace_dir)
    assert_same_rows(
        workspace.table("dataset_report").read(), run_sql(DATASET_REPORT, odd_folder)
    )
    profile_df = workspace.table("dataset_profile").read()
    assert (profile_df.count(), profile_df.filter("non_null != row_count").count()) == (
        16,
        0,
    )
    assert workspace.table("item_map").read().columns == [
        "split",
        "item_id",
        "category",
        "x",
        "y",
    ]
    assert rows(workspace.table("training_progress_low_rank").read(), "epoch") == [
        (1,),
        (2,),
    ]
    assert workspace.models().load("low_rank").settings.cross_rank == 8
    assert workspace.table("test_scores").read().count() == len(
        load_examples(odd_folder, "test")
    )
    users_df = workspace.sampled_users().read()
    items_df = workspace.sampled_items().read()
    assert (
        workspace.candidates().read().count() == users_df.count() * items_df.count() > 0
    )
    assert rows(workspace.table("report_overall").read(), "users") == [
        (users_df.count(),)
    ]

    cli.main(["recommend", workspace_dir, "--model", "low_rank"])
    top_ranked_df = workspace.table("retrieved_low_rank").read().filter("rank = 1")
    assert rows(top_ranked_df, "user_id") == sorted(
        set(rows(workspace.slates("test").read(), "user_id"))
    )
