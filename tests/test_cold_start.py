"""Test cold-start preparation and downstream operators against hand-computed results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from coldslate.operators import cold_start, examples, exploration, slates
from coldslate.operators.slates import pack_sequences
from coldslate.plans import dataset, inputs
from coldslate.plans.dataset_sql import CLICK_SEQUENCES
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import small_log
from tests.support.compare import make_dataframe, rows, run_sql

NUMBERED_LINES = "line_no bigint, user_embedding array<float>"


def test_prepared_slates_preserve_order_duplicates_and_cold_users(spark):
    columns = (
        "slate_id",
        "history",
        "impressions",
        "history_all_categories",
        "history_all",
    )
    assert rows(pack_sequences(small_log.prepared_slates(spark)), *columns) == [
        (1, "N2 N1 N2", "N4-1 N1-0", "sports news news news", "N3 N2 N1 N2"),
        (2, "N2 N1 N2", "N2-0", "sports news news news", "N3 N2 N1 N2"),
        (3, "", "N1-1 N2-0", "sports finance", "N3 N5"),
        (7, "N4", "N2-0", "news", "N9 N4"),
    ]


def test_target_category_is_configurable(spark):
    outcomes_df = cold_start.slate_outcomes(
        small_log.raw_slates(spark), small_log.catalogue(spark), "sports"
    )
    kept_outcomes = {2: "kept_warm", 5: "kept_cold"}
    expected = [
        (slate_id, kept_outcomes.get(slate_id, "no_sports_shown"))
        for slate_id in range(1, 8)
    ]
    assert rows(outcomes_df, "slate_id", "outcome") == expected


def test_restrict_history_is_idempotent(spark):
    catalogue_df = small_log.catalogue(spark)
    once_df = pack_sequences(
        cold_start.restrict_history(small_log.raw_slates(spark), catalogue_df)
    )
    twice_df = pack_sequences(cold_start.restrict_history(once_df, catalogue_df))
    assert rows(twice_df, "slate_id", "history") == rows(once_df, "slate_id", "history")


def test_first_slate_per_user_orders_by_timestamp_not_string(spark):
    first_slates_df = slates.first_slate_per_user(small_log.prepared_slates(spark))
    assert rows(first_slates_df, "slate_id") == [(1,), (3,), (7,)]


def test_category_shares_and_history_size_cdf(spark):
    prepared_df = small_log.prepared_slates(spark).withColumn("split", lit("train"))
    shares_df = exploration.topic_distribution(prepared_df).where("level = 'category'")
    expected = [("finance", 1 / 7), ("news", 4 / 7), ("sports", 2 / 7)]
    assert rows(shares_df, "token", "share") == expected
    cdf_rows = rows(exploration.history_size_cdf(prepared_df, largest=5))
    assert [share for *_, share in cdf_rows] == [None] * 5 + [0.25, 0.5, 0.5, 1, 1]


def test_class_weights_balance_labels(spark):
    weights_df = examples.class_weights(
        examples.build_examples(small_log.prepared_slates(spark))
    )
    assert rows(weights_df, "click", "examples", "weight") == [
        (0, 4, 0.75),
        (1, 2, 1.5),
    ]


def test_missing_user_vector_raises(spark):
    schema = "slate_id bigint, user_embedding array<float>"
    vectors_df = make_dataframe(
        spark, [(slate_id, [0.5]) for slate_id in (1, 2, 7)], schema
    )
    with pytest.raises(PySparkException, match="slate 3 has no user vector"):
        examples.attach_user_vectors(
            small_log.prepared_slates(spark), vectors_df
        ).collect()


def test_positional_join_requires_one_vector_per_slate(spark):
    lines_df = make_dataframe(spark, [(0, [1]), (1, [2])], NUMBERED_LINES)
    with pytest.raises(ValueError, match="2 vectors for 4 slates"):
        examples.attach_vectors_by_position(small_log.prepared_slates(spark), lines_df)


def test_positional_join_assigns_vectors_in_slate_id_order(spark, either_scale):
    lines_df = make_dataframe(spark, [(n, [n]) for n in range(4)], NUMBERED_LINES)
    joined_df = examples.attach_vectors_by_position(
        small_log.prepared_slates(spark), lines_df
    )
    assert rows(joined_df, "slate_id", "user_embedding") == [
        (1, [0]),
        (2, [1]),
        (3, [2]),
        (7, [3]),
    ]


def test_skewed_user_click_sequence_is_split_into_chunks(spark, as_if_large):
    raw_df = spark.range(600).selectExpr(
        "id AS slate_id",
        "IF(id % 10 = 0, string(id), 'shared') AS user_id",
        "'unknown' AS shown_at",
        "concat('N', id, '-1 N0-0') AS impressions",
    )
    assert slates.click_sequence_pieces(raw_df).where("user_id = 'shared'").count() > 1
    full_sequence = slates.click_sequences(raw_df).where("user_id = 'shared'").first()
    assert full_sequence.clicked == " ".join(f"N{i}" for i in range(600) if i % 10)


def test_click_chunks_concatenate_to_full_sequence(
    spark, sample_folder, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    chunks = (
        dataset.click_sequence_pieces(spark, sample_folder)
        .toPandas()
        .sort_values("piece_no")
    )
    by_user = chunks.groupby("user_id")
    assert chunks.piece_no.max() > 1 and (chunks.piece_no == by_user.cumcount()).all()
    expected = run_sql(CLICK_SEQUENCES, sample_folder).to_pandas().set_index("user_id")
    assert by_user.clicked.agg(" ".join).to_dict() == expected.clicked.to_dict()


def test_click_chunk_size_is_independent_of_shuffle_partitions(
    spark, sample_folder, configure
):
    raw_df = inputs.load_raw_slates(spark, sample_folder, "train")
    results = []
    for partitions in ("1", "5", "17"):
        configure(LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": partitions})
        results.append(rows(slates.click_sequence_pieces(raw_df, piece_clicks=3)))
    assert results[0] == results[1] == results[2]
    last_chunk_no = {user_id: chunk_no for user_id, chunk_no, *_ in results[0]}
    for user_id, chunk_no, clicked, num_clicks, _ in results[0]:
        assert len(clicked.split()) == num_clicks <= 3
        assert num_clicks == 3 or chunk_no == last_chunk_no[user_id]
