"""Keyed Parquet tables of item, word or user vectors for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit

from coldslate.schemas import USER_VECTORS
from coldslate.sources.store import PARQUET, FileFormat


def vector_width(vectors: DataFrame) -> int | None:
    """Return the ``embedding`` dimension, or None for empty input. Raise if dimensions differ."""
    dim = coalesce(array_size("embedding"), lit(0))
    min_dim, max_dim = vectors.agg(F.min(dim), F.max(dim)).first()
    if min_dim != max_dim:
        raise ValueError(
            f"vectors must have one width but have {min_dim} to {max_dim} values"
        )
    return max_dim


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write the vectors after validating that they all have the same dimension."""
    vector_width(vectors)
    PARQUET.write(vectors, path)


def read_user_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_VECTORS).parquet(path)


VECTOR_TABLE = FileFormat(write_vectors, PARQUET.read)
USER_VECTOR_TABLE = FileFormat(PARQUET.write, read_user_vectors)
