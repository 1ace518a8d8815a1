"""Versioned outputs that stay consistent when a run is interrupted.

Each write goes to a new version directory and ends with a completion marker. Readers use the latest
complete version, so partial writes are never visible, overwrites are atomic, and nothing is ever
deleted. Cleanup of old versions is left to the storage retention policy.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from coldslate.sources.files import HadoopFiles

COMPLETION_MARKER = "_COMPLETE"
VERSION_PATTERN = "v" + "[0-9]" * 6


class FileFormat(NamedTuple):
    """A pair of functions that write a DataFrame to a new directory and read it back."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str], DataFrame]


PARQUET = FileFormat(
    write=lambda df, path: df.write.parquet(path),
    read=lambda spark, path: spark.read.parquet(path),
)


class VersionedFolder:
    """A directory of numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFiles(spark, path)

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or None if there is none."""
        markers = self.files.glob(f"{self.path}/{VERSION_PATTERN}/{COMPLETION_MARKER}")
        return markers[-1].removesuffix(f"/{COMPLETION_MARKER}") if markers else None

    def current(self) -> str:
        """Like :meth:`latest`, but raise ``FileNotFoundError`` if no version is complete."""
        version_dir = self.latest()
        if version_dir is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return version_dir

    def is_fresh(self, lineage: Sequence = ()) -> bool:
        """Return whether the latest complete version was built from the same inputs and settings."""
        version_dir = self.latest()
        if version_dir is None:
            return False
        return self.files.read_text(
            f"{version_dir}/{COMPLETION_MARKER}"
        ) == _describe_lineage(lineage)

    @contextmanager
    def new_version(self, lineage: Sequence = ()) -> Iterator[str]:
        """Yield the path of a new version, and mark it complete if the block succeeds.

        ``lineage`` lists the settings and upstream versioned folders that the output depends on.
        """
        existing_dirs = self.files.glob(f"{self.path}/{VERSION_PATTERN}")
        version = int(existing_dirs[-1].rpartition("/v")[2]) + 1 if existing_dirs else 1
        version_dir = f"{self.path}/v{version:06d}"
        lineage_json = _describe_lineage(lineage)
        yield version_dir
        self.files.write_text(f"{version_dir}/{COMPLETION_MARKER}", lineage_json)


def content_digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, for use in ``lineage``."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count} rows, digest {hash_sum}"


def _describe_lineage(lineage: Sequence) -> str:
    """Serialise lineage as JSON, recording settings by value and outputs by current version."""
    return json.dumps(
        [
            (
                entry.current().rpartition("/")[2]
                if isinstance(entry, VersionedFolder)
                else repr(entry)
            )
            for entry in lineage
        ]
    )


class StoredTable(VersionedFolder):
    """A versioned table that is read from its latest complete version."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(spark, path)
        self.file_format = file_format

    def read(self) -> DataFrame:
        return self.file_format.read(self.spark, self.current())

    def write(self, df: DataFrame, lineage: Sequence = ()) -> "StoredTable":
        """Write ``df`` as a new version. It may safely be derived from the version it replaces."""
        with self.new_version(lineage) as version_dir:
            self.file_format.write(df, version_dir)
        return self

    def materialise(
        self,
        build: Callable[[], DataFrame],
        lineage: Sequence = (),
        overwrite: bool = False,
    ) -> "StoredTable":
        """Write the result of ``build()`` if the table is missing or stale, or ``overwrite`` is set."""
        if overwrite or not self.is_fresh(lineage):
            self.write(build(), lineage)
        return self


class PartitionedTable:
    """A Parquet table whose ``<label>=<value>`` partitions are committed independently."""

    def __init__(self, spark: SparkSession, path: str, label: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.label = label
        self.schema = schema
        self.files = HadoopFiles(spark, path)

    def part(self, value: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{self.label}={value}")

    def complete_parts(self) -> dict[str, str]:
        """Map each partition value to the path of its latest complete version."""
        markers = self.files.glob(
            f"{self.path}/{self.label}=*/{VERSION_PATTERN}/{COMPLETION_MARKER}"
        )
        version_dirs = [
            marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers
        ]
        return {path.split("/")[-2].partition("=")[2]: path for path in version_dirs}

    def read(
        self, partition_filter: Callable[[str], bool] = lambda value: True
    ) -> DataFrame:
        """Read the complete partitions whose value satisfies ``partition_filter``."""
        version_dirs = [
            path
            for value, path in self.complete_parts().items()
            if partition_filter(value)
        ]
        return self.spark.read.schema(self.schema).parquet(*version_dirs)
