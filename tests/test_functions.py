"""Tests for column expressions and array helpers."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from coldslate.functions import batches, hashing, text, vectors
from tests.support.compare import make_dataframe, rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_dataframe(spark, enumerate(values), f"number int, value {data_type}")
    return [result for _, result in rows(df.select("number", column_fn("value")))]


def test_tokens_splits_on_ascii_whitespace_only(spark):
    cases = {
        None: [],
        "": [],
        " \t": [],
        " a  b\x0bc\n": ["a", "b", "c"],
        "a\xa0b": ["a\xa0b"],
    }
    assert evaluate(spark, text.tokens, cases) == list(cases.values())


def test_shown_items_splits_on_last_hyphen_and_skips_malformed_tokens(spark):
    impressions, null_result = evaluate(
        spark, text.shown_items, ["N5 N5- N5-2 -1 a-b-1 N5-01 --0 N5-0", None]
    )
    assert list(map(tuple, impressions)) == [("a-b", 1), ("-", 0), ("N5", 0)]
    assert null_result == []


def test_parse_time_reads_12_hour_format_without_timezone(spark):
    cases = {
        "9/27/2023 1:05:58 PM": datetime(2023, 9, 27, 13, 5, 58),
        "09/07/2023 01:05:58 AM": datetime(2023, 9, 7, 1, 5, 58),
        "12/12/2023 12:12:12 AM": datetime(2023, 12, 12, 0, 12, 12),
        "1/1/2024 12:00:00 PM": datetime(2024, 1, 1, 12),
        "3/12/2023 2:30:00 AM": datetime(2023, 3, 12, 2, 30),
        "2/29/2023 1:00:00 PM": None,
        "13/1/2023 1:00:00 PM": None,
        "9/27/2023 13:00:00 PM": None,
        "9/27/2023 1:05:58 PM\n": None,
        "2023-09-27 01:05:58": None,
        None: None,
    }
    assert evaluate(spark, text.parse_time, cases) == list(cases.values())


def test_unit_normalises_vectors_and_preserves_zero_vectors(spark):
    normalised, zero = evaluate(spark, vectors.unit, [[3, -4], [0, 0]], "array<float>")
    assert normalised == pytest.approx([0.6, -0.8])
    assert zero == [0, 0]


def test_random_vector_values_are_uniformly_distributed(spark):
    values_df = spark.range(200).select(
        explode(hashing.random_vector(50, 0.05, 1, "id"))
    )
    quantiles = np.quantile(values_df.collect(), [0, 0.25, 0.5, 1])
    assert quantiles == pytest.approx([-0.05, -0.025, 0, 0.05], abs=2e-3)


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2))))
def test_sum_rows_accumulates_source_rows_by_target_index(pairs):
    matrix = np.arange(10.0).reshape(5, 2)
    expected = np.zeros((3, 2))
    for source, target in pairs:
        expected[target] += matrix[source]
    source_indices, target_indices = np.array(pairs, dtype=int).reshape(-1, 2).T
    assert (
        batches.sum_rows(matrix, source_indices, target_indices, 3) == expected
    ).all()


@given(st.lists(st.none() | st.lists(st.integers(0, 9))), st.integers(0, 3))
def test_flatten_returns_row_indices_for_sliced_columns(lists, start):
    values, row_indices = batches.flatten(pa.array(lists, pa.list_(pa.int64()))[start:])
    expected = [
        (value, i) for i, row in enumerate(lists[start:]) for value in row or []
    ]
    assert list(zip(values.to_pylist(), row_indices)) == expected


def test_to_matrix_rejects_ragged_vectors():
    with pytest.raises(ValueError, match="2 values"):
        batches.to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]), 2)
