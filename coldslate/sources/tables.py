"""Input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldslate import schemas
from coldslate.defaults import SPLITS
from coldslate.operators.frames import union_with_label
from coldslate.runtime import map_concurrently

SCHEMAS = {
    "slates_train": schemas.RAW_SLATES,
    "slates_test": schemas.RAW_SLATES,
    "slate_lines": schemas.SLATE_LINES,
    "articles": schemas.CATALOGUE,
    "articles_later": schemas.CATALOGUE,
    "pretrained_vectors": schemas.ITEM_VECTORS,
    "ranker_layers": schemas.RANKER_LAYERS,
    "ranker_item_weights": schemas.RANKER_ITEM_WEIGHTS,
    "ranker_subcategory_weights": schemas.RANKER_SUBCATEGORY_WEIGHTS,
    "trial_scores": schemas.TRIAL_SCORES,
    "trial_lists": schemas.RECOMMENDATION_LISTS,
}


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in an input directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str) -> StructType:
        """Return the declared schema. For ``trial_scores``, append the score columns in the files."""
        declared_schema = StructType.fromDDL(SCHEMAS[name])
        if name != "trial_scores":
            return declared_schema
        file_schema = self.spark.read.parquet(self.path(name)).schema
        score_fields = [
            field
            for field in file_schema
            if field.name.startswith(schemas.SCORE_PREFIX)
        ]
        return StructType(declared_schema.fields + score_fields)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def slates(self) -> DataFrame:
        """Return the union of the raw train and test slates, labelled by a ``split`` column."""
        return union_with_label(
            {split: self.read(f"slates_{split}") for split in SPLITS}, "split"
        )

    def stream(self, name: str, batch_bytes: int = 16 * 2**30) -> DataFrame:
        """Read the table as a file stream, with about ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(self.schema(name))
        # File streams require a directory or a glob; the glob also supports single-file tables.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def check(self, *names: str) -> None:
        """Validate table schemas, raising if a declared column is missing or has the wrong type."""
        dfs = map_concurrently(
            self.spark, lambda name: self.spark.read.parquet(self.path(name)), names
        )
        for name, actual_types in zip(names, (dict(df.dtypes) for df in dfs)):
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected = field.dataType.simpleString()
                if actual_types.get(field.name) != expected:
                    actual = actual_types.get(field.name, "missing")
                    raise ValueError(
                        f"{name}.{field.name} must be {expected} but is {actual}"
                    )
