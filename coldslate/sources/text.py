"""Text readers and writers for comma-delimited user vectors and the user history corpus."""

from functools import partial
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    col,
    concat_ws,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    transform,
    when,
)

from coldslate.defaults import EMBEDDING_DIM
from coldslate.functions.text import tokens
from coldslate.operators.ordering import number_rows
from coldslate.runtime import task_count
from coldslate.sources.store import FileFormat

# Writer options for text outputs that scale with the log size. Readers infer the codec from the
# file extension, and the fastest level compresses nearly as well as the others.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_corpus(corpus: DataFrame, path: str, **options: str) -> None:
    """Write each ``sentence`` as one line of space-separated tokens."""
    corpus.select(array_join("sentence", " ")).write.options(**options).text(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(tokens("value").alias("sentence"))


def write_user_vectors(vectors: DataFrame, path: str, **options: str) -> None:
    """Write one comma-separated line per slate: ``slate_id``, ``known_items`` and the embedding."""
    values = col("user_embedding").cast("array<string>")
    lines_df = vectors.select(concat_ws(",", "slate_id", "known_items", values))
    lines_df.write.options(**options).text(path)


def read_user_vectors(
    spark: SparkSession, path: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    lines_df = spark.read.text(path).select(split("value", ",", 3).alias("fields"))
    keyed_df = lines_df.select(
        get("fields", 0).cast("bigint").alias("slate_id"),
        get("fields", 1).cast("int").alias("known_items"),
        get("fields", 2).alias("value"),
    )
    return _parse_vectors(keyed_df, width)


def write_keyless_vectors(vectors: DataFrame, path: str) -> None:
    """Write keyless vectors in scientific notation, for tools that match lines to slates by position.

    Read in filename order, the output has one line per slate, sorted by ascending ``slate_id``.
    """
    partitioned_df = vectors.repartitionByRange(
        task_count(vectors.sparkSession), "slate_id"
    )
    formatted = transform("user_embedding", lambda value: format_string("%.8e", value))
    partitioned_df.sortWithinPartitions("slate_id").select(
        array_join(formatted, ",")
    ).write.text(path)


def read_keyless_vectors(
    spark: SparkSession, path: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Read keyless vectors as ``(line_no, user_embedding)``."""
    return _parse_vectors(read_numbered_lines(spark, path), width)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory in filename order, as ``(line_no, value)``, numbered from 0.

    Lines are ordered by file path, block offset and position within the block, so the numbering
    does not depend on how Spark splits the files across tasks.
    """
    lines_df = spark.read.text(path).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    numbered_df = number_rows(
        lines_df, [], ["file_path", "file_block_start", "place_in_block"]
    )
    return numbered_df.select(col("row_no").alias("line_no"), "value")


def _parse_vectors(lines_df: DataFrame, width: int) -> DataFrame:
    """Parse ``value`` into ``user_embedding``; fail the job unless it has ``width`` finite numbers."""
    error_msg = concat_ws(" ", lit(f"expected {width} numbers but found:"), "value")
    values = col("user_embedding")
    # Also rejects nulls (array_contains returns null) and NaN (array_max treats it as the largest).
    all_finite = ~array_contains(values, lit("-inf").cast("float")) & (
        array_max(values) < inf
    )
    validated = when((size(values) == width) & all_finite, values).otherwise(
        raise_error(error_msg)
    )
    parsed_df = lines_df.withColumn(
        "user_embedding", split("value", ",").try_cast("array<float>")
    )
    return parsed_df.withColumn("user_embedding", validated).drop("value")


CORPUS_TEXT = FileFormat(partial(write_corpus, **GZIP), read_corpus)
USER_VECTORS_TEXT = FileFormat(partial(write_user_vectors, **GZIP), read_user_vectors)
