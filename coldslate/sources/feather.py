"""Read and write Feather (Arrow IPC) files directly from Spark tasks.

Each task writes uniquely named files and returns their metadata. Spark commits this metadata as
the dataset's manifest, so files from failed or duplicate task attempts are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from coldslate.functions.batches import list_sizes, to_lists
from coldslate.runtime import task_count
from coldslate.sources.files import HadoopFiles
from coldslate.sources.store import FileFormat

MANIFEST = "manifest"
MANIFEST_SCHEMA = "task bigint, file string, batches bigint"

# Schema-only file written with every dataset, so that even an empty table has a schema.
SCHEMA_FILE = "schema.feather"

# Record batches per input split, so that multiple tasks can read a large file.
BATCHES_PER_READ = 8


def write_feather(rows: DataFrame, path: str, compression: str | None = "lz4") -> None:
    """Write one Feather file per non-empty partition to a new directory at ``path``."""
    write_folder(
        rows, path, to_arrow_schema(rows.schema), lambda batches: [batches], compression
    )


def write_folder(
    rows: DataFrame,
    path: str,
    schema: pa.Schema,
    split_into_files: Callable[
        [Iterator[pa.RecordBatch]], Iterable[Iterator[pa.RecordBatch]]
    ],
    compression: str | None,
) -> None:
    """Like :func:`write_feather`; ``split_into_files`` maps a partition to per-file batches."""
    hadoop_fs = HadoopFiles(rows.sparkSession, path)
    if hadoop_fs.glob(path):
        raise FileExistsError(path)
    hadoop_fs.make_folder(path)
    folder = hadoop_fs.qualify(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batches in split_into_files(batches):
            first_batch = next(file_batches, None)
            if first_batch is not None:
                partition_id = TaskContext.get().partitionId()
                name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.feather"
                all_batches = chain([first_batch], file_batches)
                count = write_file(
                    f"{folder}/{name}", first_batch.schema, all_batches, compression
                )
                yield pa.record_batch(
                    {"task": [partition_id], "file": [name], "batches": [count]}
                )

    write_file(f"{folder}/{SCHEMA_FILE}", schema, iter(()), compression)
    rows.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(f"{folder}/{MANIFEST}")


def read_feather(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a directory written by :func:`write_feather`, or a single Feather file from any tool.

    Only ``columns`` are read and decompressed; a missing column raises ``ValueError``.
    For filter pushdown and directories written by other tools, see :mod:`.feather_format`.
    """
    dataset = open_dataset(spark, path)
    file_schema = dataset.schema
    names = list(file_schema.names if columns is None else columns)
    if missing := [name for name in names if name not in file_schema.names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    spark_schema = from_arrow_schema(file_schema, prefer_timestamp_ntz=True)
    return dataset.read(
        StructType([spark_schema[name] for name in names]), without_views
    )


def read_features(
    spark: SparkSession, path: str, features: Sequence[str], label: str | None = "click"
) -> DataFrame:
    """Read the given feature columns, followed by the optional label cast to a 32-bit integer."""
    if label is None:
        return read_feather(spark, path, features)
    return read_feather(spark, path, [*features, label]).withColumn(
        label, col(label).cast("int")
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files committed by :func:`write_feather`, ordered by partition id."""
    folder, _, manifest = open_dataset(spark, path)
    return [f"{folder}/{entry.file}" for entry in sorted(manifest.collect())]


class Dataset(NamedTuple):
    """A Feather dataset's directory, schema and manifest."""

    folder: str
    schema: pa.Schema
    manifest: DataFrame

    def read(
        self, schema: StructType, convert: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        """Read the columns in ``schema``, applying ``convert`` to each record batch."""
        folder = self.folder
        arrow_schema = to_arrow_schema(schema)
        field_indices = [self.schema.get_field_index(name) for name in schema.names]

        def read_splits(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcReadOptions(
                included_fields=field_indices, use_threads=False
            )
            for split in chain.from_iterable(batch.to_pylist() for batch in splits):
                with _open(f"{folder}/{split['file']}") as source:
                    reader = pa.ipc.open_file(source, options=options)
                    end = min(
                        split["start"] + BATCHES_PER_READ, reader.num_record_batches
                    )
                    for batch in map(reader.get_batch, range(split["start"], end)):
                        yield convert(batch.select(schema.names)).cast(arrow_schema)

        offsets = explode(sequence(lit(0), col("batches") - 1, lit(BATCHES_PER_READ)))
        splits_df = self.manifest.where("batches > 0").withColumn("start", offsets)
        partition_id = expr(f"int(task + start DIV {BATCHES_PER_READ})")
        partitioned_df = splits_df.repartitionById(
            task_count(splits_df.sparkSession), partition_id
        )
        return partitioned_df.mapInArrow(read_splits, schema)


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open a directory written by :func:`write_folder`, or a single Feather file."""
    hadoop_fs = HadoopFiles(spark, path)
    path = hadoop_fs.qualify(path)
    if hadoop_fs.glob(f"{path}/{SCHEMA_FILE}"):
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/{MANIFEST}")
        with _open(f"{path}/{SCHEMA_FILE}") as source:
            return Dataset(
                path,
                to_spark_compatible_schema(pa.ipc.open_file(source).schema),
                manifest,
            )
    folder, _, name = path.rpartition("/")
    with _open(path) as source:
        reader = pa.ipc.open_file(source)
        manifest = spark.createDataFrame(
            [(0, name, reader.num_record_batches)], MANIFEST_SCHEMA
        )
        return Dataset(folder, to_spark_compatible_schema(reader.schema), manifest)


def to_spark_compatible_schema(schema: pa.Schema) -> pa.Schema:
    """Replace list view types, which Spark does not support, with list types."""
    for index, field in enumerate(schema):
        if pa.types.is_list_view(field.type):
            schema = schema.set(
                index, field.with_type(pa.list_(field.type.value_field))
            )
    return schema


def without_views(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Materialise list views as lists. Arrow's built-in cast corrupts views that share values."""
    for index, (name, column) in enumerate(zip(batch.column_names, batch.columns)):
        if pa.types.is_list_view(column.type):
            lists = to_lists(column.flatten(), list_sizes(column))
            lists = pa.ListArray.from_arrays(
                lists.offsets, lists.values, mask=column.is_null()
            )
            batch = batch.set_column(index, name, lists)
    return batch


def write_file(
    uri: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
    compression: str | None,
) -> int:
    """Write one Feather file and return the number of record batches written."""
    filesystem, path = locate(uri)
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with filesystem.open_output_stream(path) as sink:
        with pa.ipc.new_file(sink, schema, options=options) as writer:
            for batch in batches:
                writer.write_batch(batch)
            return writer.stats.num_record_batches


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


FEATHER = FileFormat(write_feather, read_feather)
