"""Tests that indexing shuffles slates once and sorts them in tasks of bounded size."""

from coldslate.operators import slate_index
from coldslate.runtime import estimated_bytes, write_scratch_table, task_count
from tests.support.compare import rows
from tests.support.shuffles import ShuffleMeter


def test_slates_are_shuffled_once_and_postings_sorted_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    slates_df = spark.range(300).selectExpr(
        "'train' AS split",
        "id AS slate_id",
        "array_join(transform(sequence(1, 60), n -> md5(concat(id, '-', n))), '') AS user_id",
        "'noon' AS shown_at",
        "'hot' AS history",
        "'N1-0' AS impressions",
    )
    raw_df = write_scratch_table(slates_df.union(slates_df.limit(5)), "raw")
    num_tasks = 2 * task_count(spark)
    monkeypatch.setattr(
        slate_index, "SORTED_BYTES", estimated_bytes(raw_df) // num_tasks
    )
    shuffle_meter = ShuffleMeter(spark)
    slate_index.SlateIndex.build(raw_df, str(tmp_path))
    assert shuffle_meter.bytes() < 1.5 * 300 * 60 * 32
    assert len(list(tmp_path.glob("postings/*/*.parquet"))) > task_count(spark)
    assert rows(spark.read.parquet(f"{tmp_path}/slates"), *slates_df.columns) == rows(
        slates_df
    )
    assert spark.read.parquet(f"{tmp_path}/postings").count() == 600
