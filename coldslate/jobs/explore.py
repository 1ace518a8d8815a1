"""Descriptive statistics for a published dataset."""

from pyspark.sql import DataFrame

from coldslate.defaults import SPLITS
from coldslate.jobs.workspace import Workspace, read_splits
from coldslate.operators.exploration import dataset_report, profile
from coldslate.operators.frames import union_with_label
from coldslate.runtime import run_concurrently
from coldslate.sources.tsv import read_packed_slates


def explore_dataset(workspace: Workspace) -> DataFrame:
    """Store a profile of each split's files, and store and return the train/test comparison."""
    slate_tables = [workspace.slates(split) for split in SPLITS]
    report = workspace.table("dataset_report")

    def profile_files() -> DataFrame:
        split_dfs = [
            read_packed_slates(workspace.spark, table.current())
            for table in slate_tables
        ]
        return union_with_label(dict(zip(SPLITS, map(profile, split_dfs))), "split")

    def build_report() -> DataFrame:
        return dataset_report(read_splits(workspace.slates))

    run_concurrently(
        workspace.spark,
        lambda: workspace.stage(
            workspace.table("dataset_profile"), profile_files, *slate_tables
        ),
        lambda: workspace.stage(report, build_report, *slate_tables),
    )
    return report.read()
