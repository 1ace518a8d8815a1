"""Lookups on tables above the broadcast threshold give the same results without a shuffle."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.operators.joins import BROADCAST_CONFIG_KEY
from coldslate.operators.lookup import Lookup, apply_to_shards
from coldslate.runtime import checkpoint
from coldslate.session import SHUFFLE_CLEANUP
from tests.support.compare import make_dataframe, get_executed_plan, rows
from tests.support.scratch import ScratchMeter

pytestmark = pytest.mark.usefixtures("own_scratch")


def test_pooling_above_broadcast_threshold_avoids_shuffle(spark, configure):
    vectors = spark.range(500).selectExpr(
        "string(id) AS item_id", "array(1F, id) AS embedding"
    )
    histories = [
        None,
        [],
        ["unlisted", None],
        *([str(n), "7", "7"] for n in range(9000)),
    ]
    slates = make_dataframe(
        spark, enumerate(histories), "slate_id bigint, history_all array<string>"
    )
    expected = rows(with_user_vectors(slates, vectors, width=2))
    configure({BROADCAST_CONFIG_KEY: "10000"})
    pooled = with_user_vectors(slates, vectors, width=2)
    assert "Exchange" not in get_executed_plan(pooled)
    assert rows(pooled) == expected


def test_shard_lookup_reads_required_vectors_and_cleans_up_files(spark, configure):
    configure({BROADCAST_CONFIG_KEY: "10000"})
    lookup_df = spark.range(1000).selectExpr(
        "id AS token", "array(float(id)) AS vector"
    )
    sharded_df = spark.range(6).selectExpr(
        "int(id % 2) AS shard", "array(int(id), 100, -1) AS ids"
    )
    lookups = {"ids": Lookup(lookup_df, 1, col("ids"))}
    meter = ScratchMeter(spark)

    def sum_vectors(shard, vectors):
        return pa.table({"total": [vectors["ids"].matrix.sum()]})

    with apply_to_shards(
        sharded_df, 2, lookups, sum_vectors, StructType.fromDDL("total int")
    ) as totals:
        assert rows(totals) == [(106,), (109,)]
        assert meter.bytes() > 0
    assert meter.bytes() == 0


def test_checkpoint_enables_shuffle_cleanup_when_unset(spark, configure):
    configure({SHUFFLE_CLEANUP: "false"})
    spark.conf.unset(SHUFFLE_CLEANUP)
    checkpoint(spark.range(3))
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
