"""Test that candidates are stored as one row per user-item pair without copying user features."""

import numpy as np
import pandas as pd
import pytest
from pyarrow import feather
from coldslate.sources.feather import list_data_files, read_feather
from coldslate.sources.feather_runs import read_runs, write_runs
from tests.support.compare import make_dataframe, rows

USERS = (
    "bin int, user_draw int, user_id string, history string, history_all_categories string,"
    " history_all_subcategories string, user_embedding array<float>"
)


@pytest.fixture
def samples(spark):
    users = [
        (1, 1, "U1", "N1 " * 500, "news " * 500, "é " * 500, [0.5] * 100),
        (1, 2, "U2", "", None, None, []),
        (1, 3, "U3", "", None, None, None),
        (None, 4, None, None, "news", "", [None, 2.0]),
        (None, 4, None, None, "news", "", [None, 2.0]),
    ]
    columns = ("nullif(string(id % 7), '3') AS subcategory", "int(id) AS draw_no")
    items_df = spark.range(1200).selectExpr(*columns, "concat('N', id) AS item_id")
    return make_dataframe(spark, users, USERS), items_df


def test_long_strings_limit_batch_size_for_standard_feather_readers(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    columns = (
        "id",
        "repeat(string(id % 10), 100000) AS text",
        "sequence(1, 200) AS step",
    )
    path = str(tmp_path / "runs")
    write_runs(
        spark.range(0, 40, 1, 1).selectExpr(*columns, "array(id) AS own"),
        path,
        ["step"],
    )
    tables = [
        feather.read_table(uri.removeprefix("file:"))
        for uri in list_data_files(spark, path)
    ]
    assert sorted(map(len, tables)) == [3000, 5000]
    assert max(len(batch) for table in tables for batch in table.to_batches()) <= 800
    loaded_df = read_runs(spark, path, ["step"]).selectExpr(
        "id", "step", "left(text, 1)", "own[0]"
    )
    assert rows(loaded_df) == [
        (n, step, str(n % 10), n) for n in range(40) for step in range(1, 201)
    ]
