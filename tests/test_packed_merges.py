"""Tests that merging shard updates in packed blocks matches aggregating and then joining them."""

import pytest

from coldslate.operators import updates
from coldslate.operators.catalogue import build_vocabularies
from tests.support.compare import rows


@pytest.mark.parametrize("shards", [2, 250])
def test_join_changes_matches_full_outer_join(spark, monkeypatch, shards):
    monkeypatch.setattr(updates, "HELD_BYTES", 5000)
    state_df = spark.range(5, 15).selectExpr(
        "id AS key", "IF(id = 7, NULL, array(1F, 2F)) AS old"
    )
    changes_df = spark.range(0, 5000, numPartitions=2)
    changes_df = changes_df.selectExpr(
        "id % 10 AS key", "array(1F, float(id % 10)) AS v", "2D AS uses"
    )
    expected_df = state_df.join(
        updates.sum_changes(changes_df, ["key"], 3, shards), "key", "full"
    )
    assert rows(updates.join_changes(state_df, changes_df, ["key"], 3, shards)) == rows(
        expected_df
    )
