"""Test that sharding produces exact shard sizes and a uniformly random row order."""

from collections import Counter
from itertools import permutations
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from coldslate.llm import queries
from coldslate.llm.sharding import (
    draw_hypergeometric,
    assign_balanced_partitions,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from coldslate.runtime import map_concurrently
from tests.llm.support import documents, with_clashing_columns
from tests.support.compare import rows
from tests.test_retries import fail_first_attempt


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def test_allocation_matrix_preserves_marginals_above_one_billion_rows():
    sizes = np.array([5, 0, 30, 1, 14]) * 10**9
    capacities = np.array([20, 20, 0, 10]) * 10**9
    matrix = np.array(
        [sample_allocation_row(source, sizes, capacities, 7) for source in range(5)]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == sizes).all() and (
        matrix.sum(axis=0) == capacities
    ).all()


def test_samples_follow_hypergeometric_distribution():
    population = np.array([3, 4, 2])
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(draw_hypergeometric(population, 4, rng)) for _ in range(10_000)
    )
    for sample, count in observed.items():
        probability = np.prod(list(map(comb, population, sample))) / comb(9, 4)
        assert sum(sample) == 4 and count / 10_000 == pytest.approx(
            probability, abs=0.015
        )


def test_shuffle_is_uniform_and_independent_of_partitioning_and_task_retries(
    spark, as_if_large
):
    df = spark.range(0, 6001, numPartitions=2)
    sharded_rows = rows(shuffle_into_shards(df, 6, rows_per_part=100))
    assert sorted(row[1:] for row in sharded_rows) == expected_shard_positions(6001, 6)
    assert np.abs(np.corrcoef(np.array(sharded_rows).T) - np.eye(3)).max() < 0.05
    assert (np.diff([row[1] for row in sharded_rows]) == 0).mean() == pytest.approx(
        1 / 6, abs=0.02
    )
    flaky_df = fail_first_attempt(df.repartition(3))
    assert rows(shuffle_into_shards(flaky_df, 6, rows_per_part=100)) == sharded_rows
    assert rows(shuffle_into_shards(df, 6, seed=1, rows_per_part=100)) != sharded_rows


def test_all_permutations_of_small_input_are_equally_likely(spark):
    df = spark.range(0, 4, numPartitions=1)

    def get_shuffled_ids(seed: int) -> tuple:
        sharded_df = shuffle_into_shards(df, 2, seed, rows_per_part=2)
        return tuple(
            row[-1]
            for row in sorted(sharded_df.select("shard", "slot", "id").collect())
        )

    observed = Counter(map_concurrently(spark, get_shuffled_ids, range(120)))
    counts = np.array([observed[permutation] for permutation in permutations(range(4))])
    # A uniform shuffle passes this chi-squared test (23 degrees of freedom) 99.9% of the time.
    assert counts.sum() == 120 and (np.square(counts - 5) / 5).sum() < 49.7


@pytest.mark.parametrize("copies", [0, 1, 400])
def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, copies):
    texts = [(1, None), (2, ""), (None, "x"), (3, "same")] * copies + [
        (4, "y" * 10**6)
    ][:copies]
    docs = with_clashing_columns(documents(spark, texts))
    sharded_df = shuffle_into_shards(
        docs.withColumn("tags", create_map("source", "text"))
    )
    assert rows(sharded_df, "shard", "slot") == expected_shard_positions(len(texts), 16)
    assert rows(sharded_df, "doc_id", "text", "rank") == rows(
        docs, "doc_id", "text", "rank"
    )


def test_duplicate_rows_are_sharded_independently(spark):
    pairs = spark.range(6000).select((col("id") % 3000).alias("id"))
    shards = np.array(rows(shuffle_into_shards(pairs, 6), "id", "shard"))[:, 1]
    assert (shards[::2] == shards[1::2]).mean() == pytest.approx(1 / 6, abs=0.03)


def test_heavily_duplicated_row_is_balanced_across_partitions_and_shards(
    spark, as_if_large
):
    skewed_id = when(col("id") % 3 > 0, col("id"))
    array_with_null = when(col("id") % 2 == 0, lit([1, None])).otherwise(lit([None, 1]))
    df = spark.range(6000).select(
        skewed_id.alias("row"), array_with_null.alias("odd.name")
    )
    assigned_df, sizes = assign_balanced_partitions(df, "draw", 60, seed=42)
    assert sizes.max() < 150
    assert (np.bincount(np.array(rows(assigned_df, "draw"))[:, 0] % 60) == sizes).all()

    result = shuffle_into_shards(df, 6, rows_per_part=100).collect()
    assert sorted((row.shard, row.slot) for row in result) == expected_shard_positions(
        6000, 6
    )
    assert Counter(repr(row[:2]) for row in result) == Counter(
        repr(r[:2]) for r in df.collect()
    )
    duplicates_per_shard = np.bincount([row.shard for row in result if row.row is None])
    np.testing.assert_allclose(duplicates_per_shard, 2000 / 6, atol=50)
    repartitioned_result = shuffle_into_shards(
        df.repartition(5), 6, rows_per_part=100
    ).collect()
    assert sorted(map(repr, repartitioned_result)) == sorted(map(repr, result))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(100), 3)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    assert rows(spark.read.parquet(path), *sharded_df.columns) == rows(sharded_df)


def test_query_assigns_every_document_to_a_shard(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    result = queries.shuffled_shards(spark, sample_folder)
    assert rows(result, "shard", "slot") == expected_shard_positions(docs.count(), 16)
    expected = docs.selectExpr(
        "doc_id", "octet_length(text) + 1", "crc32(text)", "'rows'", "NULL"
    )
    assert rows(result.drop("shard", "slot")) == rows(expected)
