"""Feather data source: ``spark.read.format("feather")`` and ``df.write.format("feather")``.

Reads a single file, a directory written by another tool (with or without Hive-style ``name=value``
partitions), or the directory layout of :mod:`.feather`, which it also writes. An explicit read
schema prunes columns. With :func:`scan_feather`, filters prune files by partition values and
min/max statistics, and rows are filtered in Arrow before they reach Spark.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from itertools import chain

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from coldslate.sources.feather import (
    MANIFEST,
    SCHEMA_FILE,
    locate,
    to_spark_compatible_schema,
    without_views,
    write_file,
)
from coldslate.sources.feather_filters import (
    ValueRange,
    can_push_down,
    has_consistent_ordering,
    file_may_match,
    to_arrow_filter,
)

SUFFIXES = (".feather", ".arrow", ".ipc")

# Default for ``splitBytes``. Larger files are split across tasks at record batch boundaries.
SPLIT_BYTES = 128 * 2**20

# A column's min/max statistics are omitted from the manifest if either bound is longer than this.
MAX_BOUND_LENGTH = 64


def register_feather(spark: SparkSession) -> None:
    """Register the Feather data source and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FeatherSource)
    # Spark resolves Python data sources through the calling thread's active session.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def scan_feather(
    spark: SparkSession,
    path: str,
    condition: Column | str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the rows matching ``condition``, pushing down as many predicates as possible.

    Spark 4.1 reuses one reader per loaded Python data source, so a filter pushed down by one query
    would also drop rows from other queries on the same DataFrame. Pushdown is therefore enabled only
    here, where the source is loaded for a single condition and later filters cannot reach it.
    """
    df = spark.read.load(
        path, format="feather", schema=schema, singleCondition=True
    ).where(condition)
    # Pushdown barrier: the optimiser never moves a filter below one it considers non-deterministic.
    return df.where(spark_partition_id() >= 0)


class FeatherSource(DataSource):
    """Feather data source. Options: ``splitBytes`` (read), ``compression`` (write: lz4, zstd, none)."""

    @classmethod
    def name(cls) -> str:
        return "feather"

    def schema(self) -> StructType:
        stored_schema, _ = _list_files(self.options["path"])
        return from_arrow_schema(stored_schema, prefer_timestamp_ntz=True).toNullable()

    def reader(self, schema: StructType) -> DataSourceReader:
        split_bytes = int(self.options.get("splitBytes", SPLIT_BYTES))
        reader_cls = (
            PushdownReader
            if self.options.get("singleCondition") == "true"
            else FeatherReader
        )
        return reader_cls(self.options["path"], to_arrow_schema(schema), split_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        codec = self.options.get("compression", "lz4")
        codec = None if codec == "none" else codec
        writer = FeatherWriter(
            self.options["path"], to_arrow_schema(schema.toNullable()), codec
        )
        writer.prepare_folder(overwrite)
        return writer


@dataclass
class _DataFile:
    """A data file with its partition values and any known column statistics."""

    path: str
    constants: dict
    ranges: dict


@dataclass
class _FileSplit(InputPartition):
    """One of ``count`` even splits of a file's record batches."""

    file: _DataFile
    number: int
    count: int


@dataclass
class FeatherReader(DataSourceReader):
    uri: str
    schema: pa.Schema
    split_bytes: int = SPLIT_BYTES
    conditions: list[Filter] = field(default_factory=list)

    def partitions(self) -> list[_FileSplit]:
        stored_schema, files = _list_files(self.uri)
        if missing := [
            name for name in self.schema.names if name not in stored_schema.names
        ]:
            raise ValueError(f"{self.uri} has no column {', '.join(missing)}")
        files = [
            file
            for file in files
            if all(file_may_match(c, file.ranges) for c in self.conditions)
        ]
        file_infos = locate(self.uri)[0].get_file_info([file.path for file in files])
        split_counts = (math.ceil(info.size / self.split_bytes) for info in file_infos)
        return [
            _FileSplit(file, n, count)
            for file, count in zip(files, split_counts)
            for n in range(count)
        ]

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        partition_values = partition.file.constants
        with locate(self.uri)[0].open_input_file(partition.file.path) as source:
            file_columns = pa.ipc.open_file(source).schema.names
            indices = [
                file_columns.index(name)
                for name in self.schema.names
                if name not in partition_values
            ]
            options = pa.ipc.IpcReadOptions(
                included_fields=indices or [0], use_threads=False
            )
            reader = pa.ipc.open_file(source, options=options)
            num_batches = reader.num_record_batches
            start, end = (
                num_batches * n // partition.count
                for n in (partition.number, partition.number + 1)
            )
            for batch in map(without_views, map(reader.get_batch, range(start, end))):
                columns = [
                    (
                        pa.repeat(partition_values[name], len(batch))
                        if name in partition_values
                        else batch[name]
                    )
                    for name in self.schema.names
                ]
                table = pa.table(columns, self.schema.names).cast(self.schema)
                for condition in self.conditions:
                    table = table.filter(to_arrow_filter(condition))
                yield from table.to_batches()


class PushdownReader(FeatherReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self.conditions = [
            condition for condition in filters if can_push_down(condition, self.schema)
        ]
        return [
            condition
            for condition in filters
            if not can_push_down(condition, self.schema)
        ]


@dataclass
class _ManifestEntry(WriterCommitMessage):
    """A task's commit message, stored as one JSON line in the manifest."""

    task: int
    file: str
    batches: int
    ranges: dict


@dataclass
class FeatherWriter(DataSourceArrowWriter):
    """Writes Feather files atomically. Tasks write hidden staging files, and the commit renames those
    from the task attempts that Spark accepted and adds them to the manifest in a single step.
    """

    uri: str
    schema: pa.Schema
    compression: str | None

    def prepare_folder(self, overwrite: bool) -> None:
        """Create a table in a missing or empty directory, or check the existing one is compatible."""
        filesystem, folder = locate(self.uri)
        filesystem.create_dir(folder)
        if not filesystem.get_file_info(fs.FileSelector(folder)):
            filesystem.create_dir(f"{folder}/{MANIFEST}")
            write_file(f"{self.uri}/{SCHEMA_FILE}", self.schema, iter(()), None)
        if not filesystem.get_file_info(f"{folder}/{SCHEMA_FILE}").is_file:
            raise FileExistsError(f"{self.uri} holds files of another tool")
        stored_schema, files = _list_files(self.uri)
        if overwrite and files:
            raise FileExistsError(f"{self.uri} has rows, and none are ever deleted")
        if from_arrow_schema(stored_schema).toNullable() != from_arrow_schema(
            self.schema
        ):
            raise ValueError(
                f"{self.uri} has other columns than the rows to be written"
            )

    def write(self, batches: Iterator[pa.RecordBatch]) -> _ManifestEntry:
        partition_id = TaskContext.get().partitionId()
        batches = filter(len, batches)
        filename = f"part-{partition_id:05d}-{uuid.uuid4().hex}.feather"
        if (first_batch := next(batches, None)) is None:
            return _ManifestEntry(partition_id, filename, 0, {})
        stats_columns = [
            column.name
            for column in self.schema
            if has_consistent_ordering(column.type)
        ]
        ranges = dict.fromkeys(stats_columns, ValueRange(None, None, False))

        def update_stats_and_cast(batch: pa.RecordBatch) -> pa.RecordBatch:
            ranges.update(
                {
                    column: ranges[column].widened(batch[column])
                    for column in stats_columns
                }
            )
            return batch.cast(self.schema)

        output_batches = map(update_stats_and_cast, chain([first_batch], batches))
        num_batches = write_file(
            f"{self.uri}/_{filename}", self.schema, output_batches, self.compression
        )
        manifest_columns = [
            c
            for c in stats_columns
            if max(len(str(x)) for x in ranges[c]) <= MAX_BOUND_LENGTH
        ]
        return _ManifestEntry(
            partition_id,
            filename,
            num_batches,
            {c: list(ranges[c]) for c in manifest_columns},
        )

    def commit(self, messages: list[_ManifestEntry]) -> None:
        (filesystem, folder), filename = locate(self.uri), f"{uuid.uuid4().hex}.json"
        with filesystem.open_output_stream(
            f"{folder}/{MANIFEST}/_{filename}"
        ) as manifest:
            for entry in messages:
                if entry.batches:
                    filesystem.move(f"{folder}/_{entry.file}", f"{folder}/{entry.file}")
                    manifest.write(f"{json.dumps(asdict(entry))}\n".encode())
        filesystem.move(
            f"{folder}/{MANIFEST}/_{filename}", f"{folder}/{MANIFEST}/{filename}"
        )

    def abort(self, messages: list[_ManifestEntry | None]) -> None:
        """Leave the hidden staging files for the storage retention policy to clean up."""


def _list_files(uri: str) -> tuple[pa.Schema, list[_DataFile]]:
    """Return a table's schema and data files, opening only one Feather file."""
    filesystem, path = locate(uri.rstrip("/"))
    if filesystem.get_file_info(f"{path}/{SCHEMA_FILE}").is_file:
        entries = []
        for manifest_path in _visible_files(
            filesystem, f"{path}/{MANIFEST}", (".json",)
        ):
            with filesystem.open_input_stream(manifest_path) as manifest:
                entries += map(json.loads, manifest.readall().splitlines())
        files = [
            _DataFile(f"{path}/{entry['file']}", {}, entry.get("ranges", {}))
            for entry in entries
        ]
        with filesystem.open_input_file(f"{path}/{SCHEMA_FILE}") as source:
            return to_spark_compatible_schema(pa.ipc.open_file(source).schema), files

    is_file = filesystem.get_file_info(path).is_file
    paths = [path] if is_file else _visible_files(filesystem, path, SUFFIXES)
    if not paths:
        raise FileNotFoundError(f"{uri} holds no Feather file")
    partition_options = (
        {} if is_file else {"partitioning": "hive", "partition_base_dir": path}
    )
    arrow_dataset = dataset.dataset(
        paths, format="ipc", filesystem=filesystem, **partition_options
    )
    files = []
    for fragment in arrow_dataset.get_fragments():
        partition_values = dataset.get_partition_keys(fragment.partition_expression)
        ranges = {
            name: ValueRange(value, value, value is None)
            for name, value in partition_values.items()
        }
        files.append(_DataFile(fragment.path, partition_values, ranges))
    return arrow_dataset.schema, files


def _visible_files(
    filesystem: fs.FileSystem, folder: str, suffixes: tuple[str, ...]
) -> list[str]:
    """Recursively list files by suffix, skipping files and directories prefixed with ``_`` or ``.``."""
    file_infos = filesystem.get_file_info(fs.FileSelector(folder, recursive=True))
    relative_paths = (
        info.path.removeprefix(folder) for info in file_infos if info.is_file
    )
    visible_paths = (
        path for path in relative_paths if "/_" not in path and "/." not in path
    )
    return sorted(folder + path for path in visible_paths if path.endswith(suffixes))
