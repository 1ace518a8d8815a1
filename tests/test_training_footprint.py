"""Training shuffle volume and disk usage do not grow with the number of shards or epochs."""

import pytest
from coldslate.operators import updates
from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.examples import build_examples
from coldslate.plans import inputs
from tests.support.compare import rows

pytestmark = pytest.mark.usefixtures("own_scratch")


def make_updates_for_ten_keys(spark):
    df = spark.range(0, 5000, numPartitions=2)
    return df.selectExpr(
        "id % 10 AS key", "array(1F, float(id % 10)) AS v", "2D AS uses"
    )


def test_tasks_preaggregate_shard_updates_before_shuffle(spark):
    subtotals = updates._subtotals(
        make_updates_for_ten_keys(spark), ["key"], shards=250
    )
    assert rows(subtotals) == [
        (n // 2, [250, 250 * (n // 2)], 500, 250) for n in range(20)
    ]


@pytest.mark.parametrize("held_bytes", [1, 5000])
def test_buffer_flushes_and_multistage_aggregation_preserve_all_updates(
    spark, as_if_large, monkeypatch, held_bytes
):
    monkeypatch.setattr(updates, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(updates, "DIRECT_TASKS", 4)
    totals = updates.sum_changes(
        make_updates_for_ten_keys(spark), ["key"], saturation=0, shards=500
    )
    assert rows(totals) == [(key, [500, 500 * key], 1 / 500) for key in range(10)]
