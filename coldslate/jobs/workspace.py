"""Dataset paths and file formats within an output folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldslate.defaults import SPLITS
from coldslate.operators.frames import union_with_label
from coldslate.ranking.model import ModelStore
from coldslate.runtime import scratch_folder
from coldslate.schemas import CANDIDATE_ITEM
from coldslate.sources.feather import FEATHER
from coldslate.sources.feather_runs import run_length_feather_format
from coldslate.sources.store import PARQUET, FileFormat, StoredTable, VersionedFolder
from coldslate.sources.text import CORPUS_TEXT, USER_VECTORS_TEXT
from coldslate.sources.tsv import CATALOGUE_TSV, SLATES_TSV, vocabulary_format
from coldslate.sources.vector_store import VECTOR_TABLE


@dataclass(frozen=True)
class Workspace:
    """Defines the path and file format of every dataset under ``root``.

    A stage is skipped if its output is complete and was built from the same inputs and settings,
    so rerunning an interrupted job resumes it. Set ``overwrite`` to force every stage to run.
    """

    spark: SparkSession
    root: str
    overwrite: bool = False
    user_vector_format: FileFormat = USER_VECTORS_TEXT

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "workspace"))

    def stage(
        self, output: StoredTable, build: Callable[[], DataFrame], *dependencies
    ) -> StoredTable:
        """Materialise ``build()`` to ``output`` if needed, given its input tables and settings."""
        return output.materialise(build, dependencies, self.overwrite)

    def table(self, name: str, file_format: FileFormat = PARQUET) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", file_format)

    def slates(self, split: str, file_format: FileFormat = SLATES_TSV) -> StoredTable:
        return self.table(f"slates_{split}", file_format)

    def slate_index(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/slate_index")

    def catalogue(self, name: str) -> StoredTable:
        return self.table(f"catalogue_{name}", CATALOGUE_TSV)

    def vocabulary(self, name: str) -> StoredTable:
        return self.table(f"vocabulary_{name}", vocabulary_format(name))

    def corpus(self) -> StoredTable:
        return self.table("corpus", CORPUS_TEXT)

    def item_vectors(self) -> StoredTable:
        return self.table("item_vectors", VECTOR_TABLE)

    def word_vectors(self) -> StoredTable:
        return self.table("word_vectors", VECTOR_TABLE)

    def user_vectors(self, split: str) -> StoredTable:
        return self.table(f"user_vectors_{split}", self.user_vector_format)

    def examples(self, split: str) -> StoredTable:
        return self.table(f"examples_{split}", FEATHER)

    def sampled_users(self) -> StoredTable:
        return self.table("sampled_users")

    def sampled_items(self) -> StoredTable:
        return self.table("sampled_items")

    def candidates(self) -> StoredTable:
        return self.table("candidates", run_length_feather_format(CANDIDATE_ITEM))

    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    def retrieval_index(self, model_name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/retrieval_index_{model_name}")


def read_splits(get_table: Callable[[str], StoredTable]) -> DataFrame:
    """Union both splits of a dataset such as :meth:`Workspace.slates`, adding a ``split`` column."""
    return union_with_label(
        {split: get_table(split).read() for split in SPLITS}, "split"
    )
