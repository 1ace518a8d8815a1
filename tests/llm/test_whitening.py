"""Test the bidiagonal solver and whitening against NumPy on synthetic and sample data."""

from fractions import Fraction
from itertools import zip_longest

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, transform

from coldslate.llm.bidiagonal import Bidiagonal
from coldslate.llm.queries import read_table, whitening_report
from coldslate.llm.vectors import is_finite_nonzero, is_finite
from coldslate.llm.whitening import exact_deviation, fit_whitening, identity_error
from tests.llm.support import with_clashing_columns
from tests.support.compare import make_dataframe, rows
from tests.test_retries import fail_first_attempt

DOUBLE_VECTORS = "vec_id long, embedding array<double>"
INTEGER_VECTORS = "vec_id long, embedding array<long>"
EDGE_CASE_VALUES = (0, 1e-8, 1e-4, 0.5, 1, 1, 1 + 1e-15, 1 + 1e-12, 1 + 1e-9)


def random_orthogonal_matrix(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size))).Q


def assert_solved(matrix: np.ndarray) -> None:
    bidiagonal = Bidiagonal.of(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)
    values = bidiagonal.singular_values()
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-13 * expected[0])
    values = values[values > 1e-9 * values[0]]
    right_vectors = bidiagonal.right_vectors(values)
    identity = np.eye(len(values))
    np.testing.assert_allclose(right_vectors.T @ right_vectors, identity, atol=1e-13)
    left_vectors = matrix @ right_vectors / values
    tolerance = 1e-12 * expected[0] / np.minimum.outer(values, values)
    assert (np.abs(left_vectors.T @ left_vectors - identity) <= tolerance).all()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_VALUES), min_size=1),
    st.sampled_from([1e-200, 1.0, 1e200]),
    st.booleans(),
)
def test_repeated_clustered_tiny_and_zero_singular_values(values, scale, rotate):
    matrix = np.diag(np.array(values) * scale)
    size = len(values)
    assert_solved(
        random_orthogonal_matrix(size, 1) @ matrix @ random_orthogonal_matrix(size, 2)
        if rotate
        else matrix
    )


@pytest.mark.parametrize("glue", [1.0, 1e-5, 1e-12, 0.0])
def test_weakly_coupled_identical_blocks(glue):
    diagonal = np.tile(np.abs(np.arange(-10, 11)) + 1.0, 5)
    superdiagonal = np.tile([1.0] * 20 + [glue], 5)
    assert_solved(np.diag(diagonal) + np.diag(superdiagonal[:-1], 1))
    assert_solved(np.triu(np.random.default_rng(0).standard_normal((150, 150))) + glue)


def test_smallest_singular_values_have_high_relative_accuracy():
    diagonal = 0.1 ** np.array([0, 40, 8, 60, 24, 16])
    superdiagonal = 0.1 ** np.array([3, 30, 9, 50, 20])
    values = Bidiagonal.of(
        np.diag(diagonal) + np.diag(superdiagonal, 1)
    ).singular_values()

    def count_values_below(bound: float) -> int:
        q, e = (
            [Fraction(x) ** 2 for x in entries]
            for entries in (diagonal, [0, *superdiagonal])
        )
        pivots = [Fraction(1)]
        for q_i, e_i, q_prev in zip(q, e, [0, *q]):
            pivots.append(q_i + e_i - Fraction(bound) ** 2 - q_prev * e_i / pivots[-1])
        return sum(pivot < 0 for pivot in pivots)

    for index, value in enumerate(values[::-1]):
        assert count_values_below(value * (1 - 1e-14)) == index
        assert count_values_below(value * (1 + 1e-14)) == index + 1


def test_report_matches_numpy_on_sample_vectors(spark, sample_folder):
    quantised = transform("embedding", lambda x: floor(x * 4096) + 10**6)
    vectors_df = read_table(spark, sample_folder, "embeddings").withColumn(
        "embedding", quantised
    )
    ids, matrix = map(np.array, zip(*rows(vectors_df, "vec_id", "embedding")))
    scaled = len(ids) * matrix - matrix.sum(axis=0)
    left, values, _ = np.linalg.svd(scaled / len(ids), full_matrices=False)

    report = whitening_report(vectors_df).orderBy("vec_id", "component").toPandas()
    actual = {name: report[name].to_numpy().reshape(len(ids), 8) for name in report}
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all()
    assert (actual["deviation"].T == np.square(scaled).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * left[:, :8]).sum(axis=0))
    np.testing.assert_allclose(
        actual["whitened"] * signs, left[:, :8] * len(ids) ** 0.5, atol=1e-11
    )
    np.testing.assert_allclose(
        actual["explained"][0], values[:8] ** 2 / (values @ values), 1e-13
    )
    assert (actual["identity_error"] < 1e-13).all()


def test_tree_merge_whitens_ill_conditioned_data_where_covariance_fails(
    spark, as_if_large
):
    stddevs = np.logspace(3, -7, 6)
    matrix = (
        np.random.default_rng(1).standard_normal((3000, 6))
        * stddevs
        @ random_orthogonal_matrix(6, 0)
        + 1e3
    )
    matrix[:1000] = matrix[0]
    vectors_df = make_dataframe(spark, enumerate(matrix), DOUBLE_VECTORS).repartition(
        40, "vec_id"
    )
    whitening = fit_whitening(vectors_df)
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) / 3000**0.5
    np.testing.assert_allclose(whitening.spreads, expected, rtol=1e-4)
    assert identity_error(whitening.apply(vectors_df)) < 1e-4
    min_cov_eigenvalue = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0]
    assert abs(min_cov_eigenvalue / expected[-1] ** 2 - 1) > 1


def test_whitening_handles_malformed_vectors_and_task_retries(spark):
    valid = [[1.0, 1.0, 0.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]] * 2 + [[]] * 8
    invalid = [None, [1.0, None], [float("nan")], [0.0, 0.0, 0.0, float("-inf")]]
    vectors_df = make_dataframe(
        spark, zip([None, *[7] * 19], valid + invalid), DOUBLE_VECTORS
    )
    whitening = fit_whitening(
        with_clashing_columns(fail_first_attempt(vectors_df.coalesce(2)))
    )
    assert whitening.size == 16
    assert whitening.explained.tolist() == pytest.approx([0.5, 0.5])

    oversized_df = make_dataframe(spark, [(8, [1.0] * 4)], DOUBLE_VECTORS)
    result_df = whitening.apply(
        vectors_df.union(oversized_df).withColumn("whitened", lit("mine"))
    )
    actual = [row.whitened for row in result_df.collect()]
    assert actual[16:] == [None] * 5
    np.testing.assert_allclose(
        np.cov(np.array(actual[:16]).T, bias=True), np.eye(2), atol=1e-14
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [([], 0), ([[]], 0), ([[3, 4]] * 3, 0), ([[99_999, 7, 1], [100_000, 8, 3]] * 3, 1)],
)
def test_zero_variance_components_are_dropped(spark, vectors, components):
    df = make_dataframe(spark, enumerate(vectors), INTEGER_VECTORS)
    assert whitening_report(df).count() == components * len(vectors)


def test_deviation_is_null_on_int64_overflow(spark):
    df = make_dataframe(spark, enumerate([[0], [10**10], [-(10**10)]]), INTEGER_VECTORS)
    assert rows(whitening_report(df), "vec_id", "deviation") == [
        (0, 0),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    "vectors",
    [
        [[2**62 + 7, -(2**62)], [2**62, -(2**62) - 5], [2**62 - 3, -(2**62) + 1]],
        [[2**63 - 1], [-(2**63)], [0]],
        [[10**9, 10**9], [-(10**9), -(10**9)], [0]],
        [[10**9], [-(10**9)], []],
    ],
    ids=[
        "far from the origin",
        "both extremes",
        "the sum overflows",
        "the sum just fits",
    ],
)
def test_deviations_match_arbitrary_precision_integers(spark, vectors):
    df = make_dataframe(spark, enumerate(vectors), INTEGER_VECTORS)
    size = len(vectors)
    columns = list(zip_longest(*vectors, fillvalue=0))
    exact = [
        sum((size * column[n] - sum(column)) ** 2 for column in columns)
        for n in range(size)
    ]
    actual_df = df.select("vec_id", exact_deviation(df, size).alias("deviation"))
    assert rows(actual_df) == [
        (n, value if value < 2**63 else None) for n, value in enumerate(exact)
    ]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_detects_finite_and_nonzero_vectors(spark, kind):
    invalid = [
        None,
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf],
        [None, np.nan],
    ]
    vectors = [*invalid, [], [0.0, -0.0], [0.0, -1e-30], [3e38]]
    df = make_dataframe(
        spark, enumerate(vectors), f"vec_id long, embedding array<{kind}>"
    )
    actual_df = df.select(
        "vec_id", is_finite("embedding"), is_finite_nonzero("embedding")
    )
    expected = (
        [(False, False)] * len(invalid) + [(True, False)] * 2 + [(True, True)] * 2
    )
    assert [row[1:] for row in sorted(actual_df.collect())] == expected
