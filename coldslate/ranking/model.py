"""Ranker weights stored as a DataFrame, and model checkpoints.

Every weight row is ``(tensor, key, weights)``. In a dense tensor the key is the row number; in
the embedding tables ``item_table`` and ``subcategory_table`` it is the token. Dense tensors are
bounded in size by the settings and are collected and broadcast. Embedding tables stay distributed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    expr,
    flatten,
    size,
)

from coldslate.functions.batches import from_matrix, list_sizes, to_matrix
from coldslate.operators.lookup import Lookup
from coldslate.operators.ordering import number_rows
from coldslate.ranking.settings import PRESETS, RankerSettings
from coldslate.sources.files import HadoopFiles
from coldslate.sources.store import VersionedFolder
from coldslate.sources.tables import InputTables

TABLE_SUFFIX = "_table"

# Value columns of the weight table. Accumulators are only present during training.
STATE_COLUMNS = ("weights", "accumulators")

Tensors = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Ranker:
    """A ranker's name, settings and weight table."""

    name: str
    settings: RankerSettings
    weights: DataFrame

    @classmethod
    def from_export(
        cls, tables: InputTables, name: str, settings: RankerSettings | None = None
    ) -> "Ranker":
        """Load a model from the exported weight tables. Settings default to the ``name`` preset."""
        settings = settings or PRESETS[name]
        model_filter = col("model") == name
        weights = (
            tables.read("ranker_layers")
            .filter(model_filter)
            .selectExpr("tensor", "string(row_no) AS key", "weights")
        )
        items = tables.read("ranker_item_weights").filter(model_filter)
        weights = weights.union(items.selectExpr("'item_table'", "item_id", "weights"))
        if "subcategory" in settings.tables:
            subcategories = tables.read("ranker_subcategory_weights")
            weights = weights.union(
                subcategories.selectExpr("'subcategory_table'", "*")
            )
        return cls(name, settings, weights)

    @cached_property
    def dense(self) -> dict[str, Tensors]:
        """Dense tensors by value column. Raises if their shapes do not match the settings."""
        shapes = self.settings.tensor_shapes()
        # One extra row is enough to detect weights from a different architecture.
        limit = sum(height for height, _ in shapes.values()) + 1
        rows = self.weights.filter(~is_embedding_table()).limit(limit).toArrow()
        if unknown := set(rows["tensor"].to_pylist()) - set(shapes):
            raise ValueError(
                f"ranker {self.name} has unexpected tensors {sorted(unknown)}"
            )
        values = {column: {} for column in STATE_COLUMNS if column in rows.column_names}
        for tensor, (height, width) in shapes.items():
            tensor_rows = rows.filter(pc.equal(rows["tensor"], tensor))
            row_numbers = np.asarray(tensor_rows["key"].cast(pa.int64()))
            if sorted(row_numbers) != list(range(height)) or set(
                list_sizes(tensor_rows["weights"])
            ) != {width}:
                raise ValueError(
                    f"{tensor} of ranker {self.name} must be {height} by {width}"
                )
            for column, tensors in values.items():
                tensors[tensor] = to_matrix(tensor_rows[column], width)[
                    row_numbers.argsort()
                ]
        return values

    def check_shapes(self) -> "Ranker":
        """Raise if the dense tensors or embedding tables do not match the settings."""
        widths = (
            self.weights.filter(is_embedding_table())
            .select("tensor", size("weights"))
            .distinct()
        )
        expected = {
            table + TABLE_SUFFIX: width for table, width in self.settings.tables.items()
        }
        for tensor, width in widths.collect():
            if expected.get(tensor) != width:
                raise ValueError(
                    f"{tensor} of ranker {self.name} must not be {width} wide"
                )
        # Accessing the property collects and validates the dense tensors.
        _ = self.dense
        return self

    def lookups(self, value_columns: Sequence[str] = ("weights",)) -> dict[str, Lookup]:
        """Build a token lookup per embedding table. Each vector concatenates ``value_columns``."""
        lookups = {}
        for table, width in self.settings.tables.items():
            columns = [
                feature.column
                for feature in self.settings.features
                if feature.table == table
            ]
            tokens = flatten(array_compact(array(*columns)))
            rows = self.weights.filter(col("tensor") == table + TABLE_SUFFIX)
            entries = rows.select(
                col("key").alias("token"), concat(*value_columns).alias("vector")
            )
            lookups[f"{self.name}/{table}"] = Lookup(
                entries, width * len(value_columns), tokens
            )
        return lookups

    def write(self, folder: str) -> None:
        """Write the weights and settings into a new folder."""
        self.weights.write.parquet(f"{folder}/weights")
        files = HadoopFiles(self.weights.sparkSession, folder)
        files.write_text(f"{folder}/settings.json", self.settings.to_json())

    @classmethod
    def read(cls, spark: SparkSession, folder: str, name: str) -> "Ranker":
        """Load a ranker saved by :meth:`write`."""
        text = HadoopFiles(spark, folder).read_text(f"{folder}/settings.json")
        return cls(
            name,
            RankerSettings.from_json(text),
            spark.read.parquet(f"{folder}/weights"),
        )


@dataclass(frozen=True)
class ModelStore:
    """A folder with one checkpoint per model name. Saving under a name replaces its checkpoint."""

    spark: SparkSession
    path: str

    def checkpoint(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name.replace(' ', '_')}")

    def save(self, ranker: Ranker, lineage: Sequence = ()) -> None:
        with self.checkpoint(ranker.name).new_version(lineage) as folder:
            ranker.write(folder)

    def load(self, name: str) -> Ranker:
        return Ranker.read(
            self.spark, self.checkpoint(name).current(), name
        ).check_shapes()


def is_embedding_table() -> Column:
    """Return a predicate that matches the weight rows of embedding tables."""
    return col("tensor").endswith(TABLE_SUFFIX)


def weight_rows(
    tensor: str, keys: pa.Array | None = None, **matrices: np.ndarray
) -> pa.Table:
    """Build weight table rows from one matrix per value column. Keys default to row numbers."""
    height = len(next(iter(matrices.values())))
    if keys is None:
        keys = pa.array(np.arange(height)).cast(pa.string())
    values = {column: from_matrix(matrix) for column, matrix in matrices.items()}
    return pa.table({"tensor": pa.repeat(tensor, height), "key": keys, **values})


def tensor_checksums(weights: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``width`` and ``checksum`` per ``model`` and tensor of unioned weights.

    The checksum multiplies each absolute value by its 1-based row and column numbers, so it also
    detects reordered weights. Embedding rows are numbered in token order.
    """
    terms = "transform(weights, (value, i) -> abs(double(value)) * (i + 1))"
    row_sum = f"aggregate({terms}, 0D, (sum, term) -> sum + term) AS row_sum"
    rows = weights.selectExpr(
        "model", "tensor", "key", "size(weights) AS width", row_sum
    )
    embeddings = number_rows(
        rows.filter(is_embedding_table()), ["model", "tensor"], ["key"]
    ).drop("row_count")
    dense = rows.filter(~is_embedding_table()).withColumn(
        "row_no", col("key").try_cast("bigint")
    )
    return (
        dense.unionByName(embeddings)
        .groupBy("model", "tensor")
        .agg(
            count("*").alias("row_count"),
            F.max("width").alias("width"),
            expr("sum(row_sum * (row_no + 1)) AS checksum"),
        )
    )
