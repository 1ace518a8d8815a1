"""Helpers for order-insensitive result comparison, with a tolerance for floating-point columns."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldslate.sources.tables import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def make_dataframe(
    spark: SparkSession, data: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order.

    The non-floating-point scalar columns form the sort key and must uniquely identify a row.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        tolerance = 1e-6 if pa.types.is_float32(actual.type) else 1e-9
        left, right = (
            column.drop_null().cast(pa.float64()) for column in (actual, expected)
        )
        np.testing.assert_allclose(
            left,
            right,
            rtol=tolerance,
            atol=tolerance / 100,
            equal_nan=False,
            err_msg=name,
        )
    else:
        mismatches = pc.not_equal(actual, expected.cast(actual.type))
        left, right = (
            column.filter(mismatches)[:5].to_pylist() for column in (actual, expected)
        )
        assert left == right, name
