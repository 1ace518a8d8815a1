"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.functions.text import token_count
from coldslate.jobs.prepare import RawLogs, store_slates
from coldslate.jobs.workspace import Workspace
from coldslate.operators.cold_start import prepare_slates
from coldslate.ranking.model import Ranker
from coldslate.sources.tables import InputTables


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return InputTables(spark, folder).read(name)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "articles")


def load_raw_slates(
    spark: SparkSession, folder: str, split: str | None = None
) -> DataFrame:
    """Load raw slates for one split, or for both splits with a ``split`` column."""
    tables = InputTables(spark, folder)
    return tables.read(f"slates_{split}") if split else tables.slates()


def load_prepared_slates(
    spark: SparkSession, folder: str, split: str | None = None
) -> DataFrame:
    """Load and prepare slates for one split, or for both splits with a ``split`` column."""
    return prepare_slates(
        load_raw_slates(spark, folder, split), articles(spark, folder)
    )


def with_pretrained_user_vectors(slates: DataFrame, folder: str) -> DataFrame:
    return with_user_vectors(
        slates, table(slates.sparkSession, folder, "pretrained_vectors")
    )


def create_workspace_with_slates(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace and publish the prepared slates of both splits to it."""
    workspace = Workspace.scratch(spark)
    store_slates(workspace, RawLogs.from_tables(InputTables(spark, folder)))
    return workspace


def load_saved_ranker(spark: SparkSession, folder: str, name: str) -> Ranker:
    return Ranker.from_export(InputTables(spark, folder), name)


def load_trial_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Load and deduplicate the scored trial examples.

    ``history`` is replaced by its size before deduplication to avoid shuffling full histories.
    """
    scores = table(spark, folder, "trial_scores")
    examples = scores.withColumn("history_size", token_count("history")).drop("history")
    return examples.dropDuplicates(["slate_id", "pos"])


def trial_lists(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "trial_lists").dropDuplicates(["user_id", "model"])
