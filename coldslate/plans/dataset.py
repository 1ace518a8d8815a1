"""Queries that parse, filter and publish the logs and the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from coldslate.jobs.deliver import append_slates, apply_delivery, index_slates
from coldslate.jobs.intake import CatalogueStore, ingest_lines
from coldslate.jobs.prepare import (
    RawLogs,
    prepare_dataset,
    store_catalogues,
    store_slates,
    store_vocabularies,
)
from coldslate.jobs.workspace import Workspace, read_splits
from coldslate.operators import cold_start, slates
from coldslate.operators.labelling import LABELS, ArticleClassifier
from coldslate.operators.slates import pack_sequences
from coldslate.plans.inputs import (
    articles,
    load_prepared_slates,
    load_raw_slates,
    table,
)
from coldslate.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    scratch_folder,
)
from coldslate.sources.tables import InputTables


def ingest_slate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw log lines into a typed table and a quarantine, and return every line's status."""
    parsed = ingest_lines(Workspace.scratch(spark), table(spark, folder, "slate_lines"))
    return parsed.select(
        "line_id",
        "status",
        "slate_id",
        "user_id",
        "ts",
        array_size("history").alias("history_items"),
        array_size("impressions").alias("shown_items"),
        "bad_tokens",
    )


def build_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the item id, category and subcategory vocabularies that encoders use."""
    return store_vocabularies(Workspace.scratch(spark), articles(spark, folder))


def upsert_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalogue, upsert the next delivery, and return each item's merge outcome."""
    store = CatalogueStore(spark, scratch_folder(spark, "catalogue"))
    store.publish(articles(spark, folder))
    return store.merge(table(spark, folder, "articles_later"))


def slates_touched_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and index the dataset, then reprocess only the slates the next delivery affects."""
    workspace = Workspace.scratch(spark)
    logs = RawLogs.from_tables(InputTables(spark, folder))
    map_concurrently(
        spark, lambda job: job(workspace, logs), [prepare_dataset, index_slates]
    )
    return apply_delivery(workspace, table(spark, folder, "articles_later"))


def append_arrived_slates(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and index the train split, then ingest an export that also contains the test day.

    Returns the outcome for each exported slate, with its stored values if it is in the dataset.
    """
    workspace = Workspace.scratch(spark)
    logs = RawLogs.from_tables(InputTables(spark, folder))
    train_logs = logs._replace(slates={"train": logs.slates["train"]})
    run_concurrently(
        spark,
        lambda: store_slates(workspace, train_logs),
        lambda: index_slates(workspace, train_logs),
        lambda: store_catalogues(workspace, logs.catalogue),
    )
    outcomes = append_slates(workspace, logs.slates)
    stored = pack_sequences(read_splits(workspace.slates))
    return outcomes.join(stored, ["split", "slate_id"], "left")


def classify_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a text classifier on the catalogue, then label the newly delivered items."""
    catalogue = articles(spark, folder)
    model_path = scratch_folder(spark, "article-classifier")
    ArticleClassifier.fit(catalogue).save(model_path)
    new_articles = table(spark, folder, "articles_later").join(
        catalogue, "item_id", "anti"
    )
    predictions = ArticleClassifier.load(spark, model_path).predict(new_articles)
    return predictions.select(
        "item_id", *LABELS, *(f"predicted_{name}" for name in LABELS)
    )


def explode_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per clicked item in each raw history, with its position."""
    df = slates.explode_history(load_raw_slates(spark, folder))
    return df.select("split", "slate_id", "pos", "user_id", "item_id")


def explode_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per impression in each raw slate, with its click label."""
    df = slates.explode_impressions(load_raw_slates(spark, folder))
    return df.select("split", "slate_id", "pos", "user_id", "item_id", "click")


def restrict_history(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each raw history to the target category, reporting its size before and after."""
    df = cold_start.restrict_history(
        load_raw_slates(spark, folder), articles(spark, folder)
    )
    return pack_sequences(df).select(
        "split", "slate_id", "history", "history_size", "raw_size"
    )


def restrict_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each raw slate's impressions to the target category."""
    df = cold_start.restrict_impressions(
        load_raw_slates(spark, folder), articles(spark, folder)
    )
    return pack_sequences(df).select(
        "split", "slate_id", "impressions", "shown_items", "clicks"
    )


def enrich_history(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each full history with its category, subcategory and title sequences."""
    df = cold_start.enrich_history(
        load_raw_slates(spark, folder), articles(spark, folder)
    )
    return pack_sequences(df).select(
        "split", "slate_id", "known_items", *cold_start.SIDE_DATA_COLUMNS
    )


def slate_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Write the slates dropped during preparation, with reasons, and count slates by outcome."""
    raw_slates = load_raw_slates(spark, folder)
    outcomes = checkpoint(
        cold_start.slate_outcomes(raw_slates, articles(spark, folder))
    )
    Workspace.scratch(spark).table("dropped_slates").write(
        outcomes.filter("NOT kept").drop("kept")
    )
    return cold_start.count_outcomes(outcomes)


def preview_prepared_slates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each split's first five prepared slates, with raw impressions and history titles."""
    raw_slates = load_raw_slates(spark, folder)
    return pack_sequences(
        cold_start.preview_slates(raw_slates, articles(spark, folder))
    )


def user_click_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train user's clicks as one time-ordered, space-delimited sequence."""
    return slates.click_sequences(load_raw_slates(spark, folder, "train"))


def click_sequence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train user's click sequence in numbered chunks to keep row size bounded."""
    return slates.click_sequence_pieces(load_raw_slates(spark, folder, "train"))


def first_slate_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's earliest prepared slate per split; write train histories as a corpus."""
    first_slates = slates.first_slate_per_user(load_prepared_slates(spark, folder))
    first_slates = checkpoint(
        first_slates.select("split", "user_id", "slate_id", "ts", "history_all")
    )
    corpus = first_slates.filter("split = 'train'").selectExpr(
        "history_all AS sentence"
    )
    Workspace.scratch(spark).corpus().write(corpus)
    return pack_sequences(first_slates)
