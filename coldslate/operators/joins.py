"""Skew-tolerant joins between a large DataFrame and a lookup table with unique join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from coldslate.functions.hashing import random_bucket
from coldslate.runtime import checkpoint, estimated_bytes

BROADCAST_CONFIG_KEY = "spark.coldslate.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Keys with more rows than this are split into salt buckets of roughly this size.
SALT_CONFIG_KEY = "spark.coldslate.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 250_000

# Cap on the broadcast list of hot keys. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 65_536

# Hash table overhead per row, excluding the row's values.
ROW_OVERHEAD_BYTES = 48


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def rows_per_salt(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted across multiple tasks."""
    return int(spark.conf.get(SALT_CONFIG_KEY, str(DEFAULT_ROWS_PER_SALT)))


def estimate_row_bytes() -> Column:
    """Estimate the in-memory size of a lookup table row, in bytes."""
    return octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES


def join_table(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str = "slate_id",
) -> DataFrame:
    """Join to ``lookup`` with a broadcast join if it is small, or a salted join otherwise.

    Supports inner, left, semi and anti joins. Select only the required columns of ``lookup``
    first, since every column counts towards its measured size.
    """
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, salt_by)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, salt_by: str
) -> DataFrame:
    """Count rows per key, filter ``lookup`` to the keys in use, and join with hot keys salted."""
    counts = checkpoint(df.groupBy(*on).agg(count("*").alias("key_uses")))
    return _join_with_salt(
        df, lookup.join(counts, list(on), "left_semi"), counts, on, how, salt_by
    )


def join_totals(
    df: DataFrame, totals: DataFrame, on: Sequence[str], count_column: str, salt_by: str
) -> DataFrame:
    """Join rows to their group's aggregates, where ``count_column`` holds the group size."""
    counts = totals.select(*on, col(count_column).alias("key_uses"))
    return _join_with_salt(df, totals, counts, on, "inner", salt_by)


def _join_with_salt(
    df: DataFrame,
    lookup: DataFrame,
    counts: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: str,
) -> DataFrame:
    """Join with hot keys salted by ``salt_by``, replicating their lookup rows for each salt."""
    bucket_size = rows_per_salt(df.sparkSession)
    hot_keys = counts.filter(col("key_uses") > bucket_size)
    if hot_keys.isEmpty():
        return df.join(lookup, list(on), how)
    hot_keys = hot_keys.orderBy(desc("key_uses"), *on).limit(MAX_HOT_KEYS)
    hot_keys = broadcast(
        hot_keys.select(*on, ceil(col("key_uses") / bucket_size).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1)).cast("int")
    # Null join keys never match, so those rows can go to any salt bucket.
    has_null_key = array_contains(array(*(isnull(key) for key in on)), True)
    salt = random_bucket(
        when(has_null_key, MAX_HOT_KEYS).otherwise(num_salts), 0, salt_by
    )
    salted = df.join(hot_keys, list(on), "left").withColumn("salt", salt)
    replicated = lookup.join(hot_keys, list(on), "left")
    replicated = replicated.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` can be broadcast, measuring it only if Spark's estimate is too large."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    if estimated_bytes(df) <= threshold:
        return True
    return (df.agg(F.sum(estimate_row_bytes())).first()[0] or 0) <= broadcast_limit(
        spark
    )
