"""Tests for the operators that keep skewed keys and large tables distributed."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id
from pyspark.sql.types import StructType

from coldslate.operators import centres, joins, lookup, ordering, updates
from coldslate.runtime import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    write_scratch_table,
    shared_folder,
)
from coldslate.session import SHUFFLE_CLEANUP
from tests.support.compare import make_dataframe, get_executed_plan, rows


def test_running_totals_span_partitions_of_skewed_group(spark, either_scale):
    groups = {"hot": range(500), None: range(200), "rare": range(1)}
    values = [
        (group, pos, pos % 7)
        for group, positions in groups.items()
        for pos in positions
    ]
    df = make_dataframe(spark, reversed(values), "group string, place int, amount int")
    result = ordering.running_totals(
        df, ["group"], [desc("place")], ["amount"]
    ).collect()
    for group, positions in groups.items():
        amounts = [pos % 7 for pos in reversed(positions)]
        group_rows = sorted(
            (row for row in result if row.group == group), key=lambda row: -row.place
        )
        assert [row.amount_before for row in group_rows] == list(
            accumulate(amounts[:-1], initial=0)
        )
        assert {row.amount_total for row in group_rows} == {sum(amounts)}


def test_number_rows_uses_code_point_order(spark, either_scale):
    tokens = [f"N{i}" for i in range(300)] + ["n", "N😀", "NＡ", ""]
    numbered_df = ordering.number_rows(
        make_dataframe(spark, zip(tokens), "token string"), [], ["token"]
    )
    assert rows(numbered_df, "row_no", "token") == list(enumerate(sorted(tokens)))


def test_number_rows_handles_empty_input(spark, either_scale):
    assert ordering.number_rows(spark.range(0), [], ["id"]).collect() == []


def test_join_table_broadcasts_only_within_size_threshold(spark, configure):
    lookup_df = spark.range(1000).selectExpr(
        "string(id) AS item_id", "repeat('x', 1000) AS title"
    )
    tokens_df = spark.range(10).selectExpr(
        "id AS slate_id", "string(id % 2) AS item_id"
    )
    for threshold, strategy in (
        ("2000000", "BroadcastHashJoin"),
        ("500000", "SortMergeJoin"),
    ):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "1",
                joins.BROADCAST_CONFIG_KEY: threshold,
            }
        )
        assert strategy in get_executed_plan(
            joins.join_table(tokens_df, lookup_df, ["item_id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, as_if_large, how
):
    lookup_df = spark.range(50).selectExpr("id AS item_id", "id * 2 AS value")
    tokens_df = spark.range(900).selectExpr(
        "id AS slate_id", "IF(id < 90, id, 7) AS item_id"
    )
    joined_df = joins.join_table(tokens_df, lookup_df, ["item_id"], how)
    assert rows(joined_df) == rows(tokens_df.join(lookup_df, "item_id", how))
    assert (
        max(count for _, count in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 500
    )


def slice_sizes(spark):
    """Return (row count, vector count) per batch when looking up 2 of 1,000 vectors."""
    vectors_df = spark.range(1000).selectExpr(
        "string(id) AS token", "array(float(id)) AS vector"
    )
    ids_df = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "array('3', '7', '7', 'x') AS ids"
    )

    def measure_batch(batch, vectors):
        return pa.table({"rows": [len(batch)], "vectors": [len(vectors["ids"].matrix)]})

    lookups = {"ids": lookup.Lookup(vectors_df, 1, col("ids"))}
    schema = StructType.fromDDL("rows int, vectors int")
    return rows(lookup.map_with_vectors(ids_df, lookups, measure_batch, schema))


def test_small_vector_table_is_broadcast_in_full(spark):
    assert slice_sizes(spark) == [(10_000, 1000)]


def test_blocks_get_only_distinct_referenced_vectors_above_broadcast_threshold(
    spark, configure
):
    configure({joins.BROADCAST_CONFIG_KEY: "20000"})
    assert slice_sizes(spark) == [(1808, 2), (4096, 2), (4096, 2)]


def test_sum_by_key_sums_vectors_of_any_dimension_across_batches(spark, as_if_large):
    values = [("hot", [1, n], 1) for n in range(400)] + [("wide", [1, 2, 3], None)] * 2
    df = make_dataframe(
        spark, values, "key string, vector array<double>, amount double"
    )
    summed_df = updates.sum_by_key(df, ["key"])
    assert rows(summed_df) == [("hot", [400, 79_800], 400), ("wide", [2, 4, 6], 0)]


@pytest.mark.parametrize("shards", [150, 1000], ids=["one level", "two levels"])
def test_apply_changes_sums_rare_keys_and_averages_frequent_keys(
    spark, as_if_large, shards
):
    usage_counts = {"rare": 1e-6, "busy": 1e12, "dense": None}
    state_df = make_dataframe(
        spark,
        [(key, [10]) for key in [*usage_counts, "idle"]],
        "key string, v array<float>",
    )
    changes = [(key, [2], count) for key, count in usage_counts.items()] * 150
    schema = "key string, v array<float>, uses double"
    merged_df = updates.apply_changes(
        state_df, make_dataframe(spark, changes, schema), ["key"], 100, shards
    )
    values = {key: value for key, (value,) in rows(merged_df)}
    assert values == pytest.approx(
        {"rare": 310, "busy": 12, "dense": 12, "idle": 10}, rel=1e-4
    )


def test_rows_are_assigned_to_nearest_centroids(spark):
    points_df = make_dataframe(spark, [([0.9],), ([7.0],)], "point array<float>")
    assigned_df = centres.with_nearest_centroids(
        points_df, "point", np.array([[10.0], [0.0], [1.0]]), 2
    )
    assert rows(assigned_df, "centres") == [([0, 2],), ([2, 1],)]


def test_scratch_and_checkpoint_dirs_are_under_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert shared_path in scratch_folder(spark, "test")
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_path in spark.sparkContext.getCheckpointDir()


def test_write_scratch_table_uses_shared_folder_and_preserves_explicit_config(
    spark, configure
):
    configure({SHUFFLE_CLEANUP: "false"})
    scratch_df = write_scratch_table(
        spark.range(9).groupBy(expr("id % 2 AS odd")).count(), "test", "odd"
    )
    assert rows(scratch_df, "odd", "count") == [(0, 5), (1, 4)]
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in scratch_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    spark.conf.unset(SHUFFLE_CLEANUP)
    write_scratch_table(scratch_df, "test")
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "done") == [5, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
