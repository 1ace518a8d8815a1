"""Test that rows already partitioned by bucket are written without another shuffle."""

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.jobs.colocate import ColocatedSplit
from coldslate.jobs.workspace import Workspace
from coldslate.operators.cold_start import prepare_slates
from tests.support import planted_log
from tests.support.compare import get_executed_plan, rows
from tests.support.shuffles import ShuffleMeter


def test_user_vectors_are_colocated_with_slates(spark, tmp_path):
    split = ColocatedSplit(Workspace(spark, str(tmp_path)), "test", buckets=3)
    raw_df = planted_log.raw_slates(spark, 500, seed=1)
    catalogue_df = planted_log.catalogue(spark)
    split.store_slates(
        prepare_slates(split.deal(raw_df.union(raw_df)), catalogue_df), [], dealt=True
    )
    embedding_expr = (
        "transform(sequence(1, 100), n -> float(sin(hash(item_id, n)))) AS embedding"
    )
    items_df = catalogue_df.selectExpr("item_id", embedding_expr)
    meter = ShuffleMeter(spark)
    split.store_user_vectors(items_df, [])
    assert meter.bytes() < 500 * 100 * 4 / 10

    columns = ("slate_id", "history", "user_embedding")
    actual_df = split.slates_with_vectors()
    expected_df = with_user_vectors(prepare_slates(raw_df, catalogue_df), items_df)
    assert "Exchange" not in get_executed_plan(actual_df)
    assert rows(actual_df, *columns) == rows(expected_df, *columns)
