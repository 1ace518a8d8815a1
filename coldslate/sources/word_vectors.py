"""Reader for word vectors in the word2vec text format.

The header line contains the vector count and dimension. Each subsequent line contains a token and
its values, separated by single spaces, with an optional trailing space.
"""

import re
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    forall,
    left,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

from coldslate.runtime import write_scratch_table
from coldslate.sources.text import read_numbered_lines

# Embedding trainers include the end-of-sentence marker as a regular token.
END_OF_SENTENCE = "</s>"


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``item_id``, ``line_no`` and ``embedding`` for every token except end-of-sentence.

    The header is line 0. File splits are parsed in parallel. Raises ``ValueError`` for the first line
    with a wrong dimension or an invalid or non-finite value, a count mismatch, or a duplicate token.
    """
    token = substring_index("value", " ", 1)
    vector_text = regexp_extract("value", r"\A[^ ]++ ([-+.\deE ]*[.\d]) ?\z", 1)
    lines_df = read_numbered_lines(spark, path).select(
        token.alias("item_id"),
        "line_no",
        split(vector_text, " ").try_cast("array<float>").alias("embedding"),
        when(col("line_no") == 0, left("value", lit(100))).alias("header"),
    )
    lines_df = write_scratch_table(lines_df, "word-vectors")
    header = re.fullmatch(
        r"(\d+) (\d+) ?", lines_df.agg(F.max("header")).first()[0] or ""
    )
    if not header:
        raise ValueError(f"{path} does not start with a count and a width")

    vectors, (expected_count, dim) = lines_df.filter("line_no > 0").drop("header"), map(
        int, header.groups()
    )
    all_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < inf)
    )
    invalid_line = when(~all_finite | (size("embedding") != dim), col("line_no"))
    token_stats = vectors.groupBy("item_id").agg(
        count("*").alias("lines"), F.min(invalid_line).alias("bad")
    )
    actual_count, first_invalid_line, duplicate_token = token_stats.selectExpr(
        "coalesce(sum(lines), 0)", "min(bad)", "min(item_id) FILTER (WHERE lines > 1)"
    ).first()
    if first_invalid_line is not None:
        raise ValueError(
            f"line {first_invalid_line} of {path} is not a token and {dim} finite numbers"
        )
    if actual_count != expected_count:
        raise ValueError(
            f"{path} announces {expected_count} vectors but has {actual_count}"
        )
    if duplicate_token is not None:
        raise ValueError(f"{path} lists {duplicate_token!r} more than once")
    return vectors.filter(col("item_id") != END_OF_SENTENCE)
