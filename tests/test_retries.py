"""Tests that task failures and retries do not affect results."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.sources.feather import read_feather, write_feather
from tests.support.compare import assert_same_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_write_feather_writes_rows_exactly_once_on_retry(spark, tmp_path):
    df = spark.range(0, 400_000, numPartitions=2)
    write_feather(fail_first_attempt(df), str(tmp_path / "out"))
    assert_same_rows(read_feather(spark, str(tmp_path / "out")), df)


def test_block_vector_lookup_is_unaffected_by_retries(spark, as_if_large):
    items_df = spark.range(50).selectExpr(
        "string(id) AS item_id", "array(float(id), 1F) AS embedding"
    )
    slates_df = spark.range(0, 10_000, numPartitions=2).selectExpr(
        "id AS slate_id", "array(string(id DIV 150), string(id % 7)) AS history_all"
    )
    expected_df, retried_df = (
        with_user_vectors(df, items_df, width=2)
        for df in (slates_df, fail_first_attempt(slates_df))
    )
    assert_same_rows(retried_df, expected_df)
