"""Tests that the array element join used for large logs matches explode-and-join."""

import pytest
from coldslate.operators import element_join
from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.cold_start import classify_slates, enrich_history
from coldslate.operators.element_join import join_elements, should_use_element_join
from coldslate.operators.joins import BROADCAST_CONFIG_KEY
from coldslate.plans import inputs
from tests.support.compare import make_dataframe, get_executed_plan, rows


@pytest.fixture
def same_without_join(monkeypatch):
    """Return a check that forcing the element join gives the same result with a join-free plan."""

    def assert_equivalent(build_df):
        expected_df = build_df()
        monkeypatch.setattr(element_join, "MIN_ROWS_BYTES", 0)
        monkeypatch.setattr(element_join, "MIN_ROWS_SHARE", 0)
        actual_df = build_df()
        assert "Join" not in get_executed_plan(
            actual_df
        ) and "collect_list" not in get_executed_plan(actual_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert (
            sorted(map(repr, actual_df.collect()))
            == sorted(map(repr, expected_df.collect()))
            != []
        )

    return assert_equivalent


def test_join_elements_preserves_order_and_returns_null_for_unmatched_keys(spark):
    lookup_rows = [("a", "x", 1), ("b", "x", 2), ("x", None, 3)]
    lookup_df = make_dataframe(spark, lookup_rows, "k string, j string, v int")
    key_arrays = [
        [("b", "x"), ("c", "x"), ("a", "x"), ("b", "x")],
        [],
        [("x", None), (None, "x")],
    ]
    df = make_dataframe(
        spark, enumerate(key_arrays), "id int, keys array<struct<k: string, j: string>>"
    )
    joined_df = join_elements(df, lookup_df, ["k", "j"], {"keys": ["v"]})
    assert rows(joined_df, "id", "keys.v") == [
        (0, [2, None, 1, 2]),
        (1, []),
        (2, [None, None]),
    ]
    unmatched_df = join_elements(df, lookup_df.limit(0), ["k", "j"], {"keys": ["v"]})
    assert rows(unmatched_df, "id", "keys.v") == [
        (0, [None] * 4),
        (1, []),
        (2, [None] * 2),
    ]


def test_element_join_is_skipped_for_small_input_duplicate_keys_or_large_lookup(
    spark, configure
):
    large_df = spark.range(10**9)
    lookup_df = spark.range(100)
    assert should_use_element_join(large_df, lookup_df, ["id"])
    assert not should_use_element_join(spark.range(100), lookup_df, ["id"])
    assert not should_use_element_join(large_df, lookup_df.union(lookup_df), ["id"])
    configure({BROADCAST_CONFIG_KEY: "10"})
    assert not should_use_element_join(large_df, lookup_df, ["id"])


@pytest.mark.parametrize("split, details", [(None, True), ("test", False)])
def test_classify_slates_is_unchanged_by_element_join(
    spark, odd_folder, same_without_join, split, details
):
    raw_df = inputs.load_raw_slates(spark, odd_folder, split)
    catalogue_df = inputs.articles(spark, odd_folder)
    same_without_join(lambda: classify_slates(raw_df, catalogue_df, details=details))


def test_enrich_history_is_unchanged_by_element_join(
    spark, odd_folder, same_without_join
):
    raw_df = inputs.load_raw_slates(spark, odd_folder)
    catalogue_df = inputs.articles(spark, odd_folder)
    same_without_join(lambda: enrich_history(raw_df, catalogue_df))
