"""Tests that salted joins preserve all rows and mitigate partition skew."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from coldslate.operators.joins import salted_join
from tests.support.compare import rows


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(lit(hot_key))
    skewed_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", salt_by="id")
    actual = rows(
        joined_df.withColumn("task", spark_partition_id()), "id", "value", "task"
    )
    assert [row[:2] for row in actual] == rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
