"""Tests for history bins, stratified samples, candidate pairs and training batches."""

import pandas as pd
import pytest

from coldslate.operators import examples
from coldslate.operators.binning import HistoryBins, history_quantiles
from tests.support.compare import make_dataframe, rows


def sizes(spark, values):
    return make_dataframe(spark, zip(values), "history_size int")


def strata(spark, *counts):
    members = [(count, f"{count}-{i}") for count in counts for i in range(count)]
    return make_dataframe(spark, members, "stratum int, member string")


def test_bins_are_right_closed_with_separate_zero_bin(spark):
    df = sizes(spark, range(11))
    bins = HistoryBins.fit(df)
    assert bins.edges == (0, 2, 4, 6, 8, 10)
    assert rows(bins.describe(bins.assign(df)))[:4] == [
        (0, 0, None, 0),
        (1, 1, 0, 2),
        (2, 1, 0, 2),
        (3, 2, 2, 4),
    ]


def test_quantiles_are_interpolated_and_bin_edges_deduplicated(spark):
    df = sizes(spark, [0, 0, 0, 10])
    assert rows(history_quantiles(df)) == [
        (20, 0),
        (40, 0),
        (60, 0),
        (80, 4),
        (100, 10),
    ]
    assert HistoryBins.fit(df).edges == (0, 4, 10)


def test_quantiles_are_null_for_empty_input(spark):
    assert rows(history_quantiles(sizes(spark, []), [50, 100])) == [
        (50, None),
        (100, None),
    ]


def test_training_batches_are_balanced_deterministic_and_reshuffled_each_epoch(spark):
    examples_df = spark.range(30_000).selectExpr(
        "id DIV 10 AS slate_id", "int(id % 10) AS pos", "int(id % 10 = 0) AS click"
    )
    key_cols = ["epoch", "slate_id", "pos"]
    batches_pdf, repartitioned_pdf = (
        examples.training_batches(df).toPandas().set_index(key_cols).sort_index()
        for df in (examples_df, examples_df.repartition(3))
    )
    assert batches_pdf.equals(repartitioned_pdf)
    assert set(batches_pdf.batch_count) == {4}
    assert set(batches_pdf.weight) == {5, 30_000 / 54_000}
    batch_stats_pdf = batches_pdf.groupby(["epoch", "batch_id"]).weight.agg(
        ["size", "mean"]
    )
    assert batch_stats_pdf["size"].tolist() == pytest.approx([7500] * 12, abs=300)
    assert batch_stats_pdf["mean"].tolist() == pytest.approx([1] * 12, abs=0.06)
    assert (batches_pdf.batch_id[1] == batches_pdf.batch_id[2]).mean() == pytest.approx(
        0.25, abs=0.02
    )
