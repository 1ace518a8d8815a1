"""Test that repartitioning in packed blocks preserves values and keeps each shard together."""

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldslate.operators import blocks
from coldslate.operators.lookup import Lookup, apply_to_shards
from tests.support.compare import make_dataframe, rows
from tests.support.shuffles import ShuffleMeter


def test_repartition_in_blocks_preserves_values(spark, monkeypatch):
    monkeypatch.setattr(blocks, "GATHERED_BYTES", 1)
    data = [
        (0, None, None, None),
        (2, "", [], []),
        (2, "é", ["a", None], [1e-40, None, -0.0]),
    ]
    input_df = make_dataframe(
        spark, data * 2, "shard int, a string, b array<string>, c array<float>"
    )
    repartitioned_df = blocks.repartition_in_blocks(input_df, "shard", 2)
    assert sorted(map(repr, repartitioned_df.collect())) == sorted(
        map(repr, input_df.collect())
    )
    assert blocks.repartition_in_blocks(input_df.limit(0), "shard", 2).isEmpty()


def test_apply_to_shards_keeps_shards_intact_and_halves_shuffle_bytes(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    topics_expr = "transform(sequence(1, 30), n -> concat('topic', pmod(hash(id, n), 200))) AS topics"
    slates_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "int(id % 20) AS shard", topics_expr
    )
    lookup_df = make_dataframe(
        spark, [("topic1", [1.0])], "token string, vector array<float>"
    )
    lookups = {"topics": Lookup(lookup_df, 1, col("topics"))}

    def count_slates(shard_table, vectors):
        return pa.table(
            {"shard": shard_table["shard"].unique(), "slates": [len(shard_table)]}
        )

    meter = ShuffleMeter(spark)
    slates_df.repartitionById(8, "shard").write.save(format="noop", mode="append")
    baseline_bytes = meter.bytes()
    meter = ShuffleMeter(spark)
    schema = StructType.fromDDL("shard int, slates int")
    with apply_to_shards(slates_df, 20, lookups, count_slates, schema) as counts_df:
        assert rows(counts_df) == [(shard, 1000) for shard in range(20)]
    assert 0 < meter.bytes() < baseline_bytes / 2
