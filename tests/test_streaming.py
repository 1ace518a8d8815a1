"""Streaming and batch results match regardless of arrival order, batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coldslate.operators.slates import pack_sequences
from coldslate.plans import inputs, streams, streams_sql
from coldslate.sources.tables import InputTables
from coldslate.streaming import jobs, tables
from tests.support.brute_force import PlainRanker, load_examples
from tests.support.compare import assert_same_rows, make_dataframe, rows, run_sql


@pytest.fixture
def bumpy_run(spark, odd_folder, tmp_path, configure):
    """Run a streaming job over a table in three overlapping batches, injecting one failure.

    The failure occurs after the second batch is written but before Spark commits it, so that
    the restart replays the batch.
    """
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(table_name: str, make_job):
        table = pq.read_table(f"{odd_folder}/{table_name}.parquet")
        batch_size = len(table) // 3
        source_dir = Path(tmp_path, "inbox", f"{table_name}.parquet")
        source_dir.mkdir(parents=True)

        def stage_batch_and_build_job(batch_id: int, batch) -> jobs.StreamJob:
            pq.write_table(batch, source_dir / f"{batch_id}.parquet")
            stream = InputTables(spark, str(source_dir.parent)).stream(table_name)
            return make_job(stream, str(tmp_path / "out"))

        assert (
            stage_batch_and_build_job(0, table[2 * batch_size :]).catch_up().count() > 0
        )
        second_job = stage_batch_and_build_job(
            1, table[batch_size : 2 * batch_size + 20]
        )

        def store_and_crash(batch, batch_id):
            second_job.store_batch(batch, batch_id)
            raise InterruptedError("crashed on purpose")

        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            replace(second_job, store_batch=store_and_crash).catch_up()
        return stage_batch_and_build_job(2, table[: batch_size + 20]).catch_up()

    return run


def test_each_slate_is_stored_exactly_once(spark, odd_folder, bumpy_run):
    catalogue = inputs.articles(spark, odd_folder)
    stored = bumpy_run(
        "slates_train", lambda raw, out: jobs.cold_start_slates(raw, catalogue, out)
    )
    assert_same_rows(
        pack_sequences(stored), run_sql(streams_sql.PREPARED_TRAIN_SLATES, odd_folder)
    )


def test_late_arriving_slate_does_not_overwrite_newer_user_vector(
    spark, odd_folder, bumpy_run
):
    item_vectors = inputs.table(spark, odd_folder, "pretrained_vectors")
    stored = bumpy_run(
        "slates_train",
        lambda raw, out: jobs.current_user_vectors(raw, item_vectors, out),
    )
    assert_same_rows(stored, run_sql(streams_sql.LATEST_USER_VECTORS, odd_folder))


def test_late_arriving_earlier_slate_corrects_item_popularity(
    spark, odd_folder, bumpy_run
):
    catalogue = inputs.articles(spark, odd_folder)
    stored = bumpy_run(
        "slates_train", lambda raw, out: jobs.item_popularity(raw, catalogue, out)
    )
    assert_same_rows(stored, run_sql(streams_sql.TRAIN_ITEM_POPULARITY, odd_folder))


def test_emits_updates_only_for_users_whose_first_slate_changes(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    catalogue = make_dataframe(
        spark,
        [(item, "news", "local", "A title") for item in ("N1", "N2", "N3")],
        "item_id string, category string, subcategory string, title string",
    )
    schema = "slate_id long, user_id string, shown_at string, history string, impressions string"

    def stage_batch_and_build_job(*slates: tuple) -> jobs.StreamJob:
        values = [
            (n, user, f"9/2{n}/2023 1:00:00 PM", history, "N1-1")
            for n, user, history in slates
        ]
        make_dataframe(spark, values, schema).write.parquet(
            f"{tmp_path}/slates_train.parquet", "append"
        )
        stream = InputTables(spark, str(tmp_path)).stream("slates_train")
        return jobs.item_popularity(stream, catalogue, f"{tmp_path}/out")

    stage_batch_and_build_job(
        (3, "resent", "N1"), (4, "later", "N1"), (5, "earlier", "N2")
    ).catch_up()
    job = stage_batch_and_build_job(
        (3, "resent", "N1"), (6, "later", "N2"), (1, "earlier", "N3"), (7, "new", "N3")
    )
    assert rows(job.catch_up(), "item_id", "occurrences") == [("N1", 2), ("N3", 2)]
    assert rows(job.feeder.result(), "slate_id") == [(1,), (3,), (4,), (5,), (7,)]


def test_late_rows_are_counted_once_in_their_event_time_window(odd_folder, bumpy_run):
    stored = bumpy_run("trial_scores", jobs.hourly_model_quality)
    assert_same_rows(stored, run_sql(streams_sql.HOURLY_MODEL_QUALITY, odd_folder))


def test_streamed_slates_are_scored_and_ranked_once(spark, odd_folder, bumpy_run):
    items = inputs.articles(spark, odd_folder)
    ranker = inputs.load_saved_ranker(spark, odd_folder, "subcategories")
    stored = bumpy_run(
        "slates_test", lambda raw, out: jobs.scored_slates(raw, items, ranker, out)
    )
    assert_same_rows(stored, streams.stream_score_slates(spark, odd_folder))

    scored = stored.toPandas().sort_values(["slate_id", "pos"])
    expected = load_examples(odd_folder, "test")
    columns = ["slate_id", "pos", "user_id", "item_id"]
    assert scored[columns].values.tolist() == expected[columns].values.tolist()
    expected_scores = PlainRanker.load(odd_folder, "subcategories").scores(expected)
    np.testing.assert_allclose(scored.score, expected_scores)
    expected_ranks = scored.groupby("slate_id").score.rank(
        method="first", ascending=False
    )
    assert scored["rank"].tolist() == expected_ranks.tolist()


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    schema = "key string, amount bigint"
    merge = tables.additive_merge(["key"], "amount")
    table = tables.KeyedTable(spark, str(tmp_path), schema, merge, snapshot_every=2)
    assert rows(table.read()) == []
    for batch_id, changes in enumerate(
        [[("a", 1), ("b", 5)], [("a", 2)], [("b", -5), ("c", 1)]]
    ):
        table.add(batch_id, make_dataframe(spark, changes, schema))
    assert rows(table.read()) == [("a", 3), ("c", 1)]
    assert rows(table.read(before=2)) == [("a", 3), ("b", 5)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 5)]
    assert not any("changes/batch=0" in path for path in table.read().inputFiles())
