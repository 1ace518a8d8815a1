"""Training and storing vectors avoids large text files and large sort spills on disk."""

import gzip
from pathlib import Path
from coldslate.operators.updates import apply_changes
from coldslate.runtime import task_count
from tests.support.compare import rows


def test_apply_changes_uses_more_partitions_for_many_shards(spark):
    num_shards = 8 * task_count(spark)
    state = spark.range(3).selectExpr("id AS key", "array(1F) AS v")
    updates = spark.range(3 * num_shards).selectExpr(
        "id % 3 AS key", "array(2F) AS v", "1D AS uses"
    )
    merged = apply_changes(state, updates, ["key"], saturation=0, shards=num_shards)
    assert rows(merged) == [(key, [3]) for key in range(3)]
    assert merged.rdd.getNumPartitions() == 2 * task_count(spark)
