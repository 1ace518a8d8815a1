"""TSV readers for raw logs and catalogues, and readers and writers for prepared datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldslate import schemas
from coldslate.operators.slates import pack_sequences, unpack_sequences
from coldslate.sources.store import FileFormat
from coldslate.sources.text import GZIP

# Raw files have no header and no quoting, so a title may begin with an unbalanced quote.
RAW_DIALECT = {
    "sep": "\t",
    "header": False,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Standard CSV quoting: fields may be quoted, and embedded quotes are escaped by doubling.
QUOTING = {"quote": '"', "escape": '"'}

PUBLISHED_DIALECT = {**RAW_DIALECT, **QUOTING, "header": True}

# An empty history is stored as a single space, because readers parse an empty field as null.
EMPTY_HISTORY = " "


def read_raw_slates(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless five-column slate log.

    A malformed line fails the job. Use :mod:`coldslate.operators.ingest` for logs that may
    contain malformed lines.
    """
    return _read(spark, path, schemas.RAW_SLATES, RAW_DIALECT)


def read_raw_catalogue(
    spark: SparkSession, path: str, quoted: bool = False
) -> DataFrame:
    """Read a headerless eight-column catalogue. Set ``quoted`` if the file uses CSV quoting."""
    return _read(
        spark, path, schemas.CATALOGUE, RAW_DIALECT | (QUOTING if quoted else {})
    )


def write_slates(slates: DataFrame, path: str, **options: str) -> None:
    """Write prepared slates, serialising their sequence columns as strings."""
    write_packed_slates(pack_sequences(slates), path, **options)


def write_packed_slates(slates: DataFrame, path: str, **options: str) -> None:
    """Write prepared slates whose sequence columns are already serialised as strings."""
    packed_df = slates.select(schemas.column_names(schemas.PACKED_SLATES))
    _write(packed_df.replace("", EMPTY_HISTORY, "history"), path, **options)


def read_packed_slates(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared slates, leaving their sequence columns as strings."""
    return _read(spark, path, schemas.PACKED_SLATES, PUBLISHED_DIALECT)


def read_slates(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared slates, parsing their sequence columns into arrays."""
    return unpack_sequences(read_packed_slates(spark, path))


def write_catalogue(catalogue: DataFrame, path: str) -> None:
    _write(catalogue.select(schemas.column_names(schemas.CATALOGUE)), path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CATALOGUE, PUBLISHED_DIALECT)


def vocabulary_format(token_col: str) -> FileFormat:
    """Return a format that stores ``(token, ord)`` as an unnamed index, ``order`` and ``token_col``."""

    def write(vocabulary: DataFrame, path: str) -> None:
        df = (
            vocabulary.select("ord", "ord", "token")
            .orderBy("token")
            .toDF("", "order", token_col)
        )
        df.write.options(**PUBLISHED_DIALECT, emptyValue="").csv(path)

    def read(spark: SparkSession, path: str) -> DataFrame:
        df = _read(
            spark, path, "index bigint, ord bigint, token string", PUBLISHED_DIALECT
        )
        return df.select("token", "ord")

    return FileFormat(write, read)


def _write(rows: DataFrame, path: str, **options: str) -> None:
    rows.write.options(**PUBLISHED_DIALECT, **options).csv(path)


def _read(spark: SparkSession, path: str, schema: str, dialect: dict) -> DataFrame:
    return spark.read.schema(schema).options(**dialect, mode="FAILFAST").csv(path)


SLATES_TSV = FileFormat(partial(write_slates, **GZIP), read_slates)
PACKED_SLATES_TSV = FileFormat(partial(write_packed_slates, **GZIP), read_packed_slates)
CATALOGUE_TSV = FileFormat(write_catalogue, read_catalogue)
