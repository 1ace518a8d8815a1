"""Queries that stream all available files of a table and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.operators.slates import pack_sequences
from coldslate.plans.inputs import articles, load_saved_ranker, table
from coldslate.runtime import scratch_folder
from coldslate.sources.tables import InputTables
from coldslate.streaming import jobs


def stream_cold_start_slates(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the train slates as they arrive, writing each exactly once."""
    raw, output = _prepare_stream(spark, folder, "slates_train")
    return pack_sequences(
        jobs.cold_start_slates(raw, articles(spark, folder), output).catch_up()
    )


def stream_user_vector_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each train user's vector from their latest slate."""
    raw, output = _prepare_stream(spark, folder, "slates_train")
    vectors = table(spark, folder, "pretrained_vectors")
    return jobs.current_user_vectors(raw, vectors, output).catch_up()


def stream_item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain item counts over train users' first slates, correcting for late-arriving data."""
    raw, output = _prepare_stream(spark, folder, "slates_train")
    return jobs.item_popularity(raw, articles(spark, folder), output).catch_up()


def stream_score_slates(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank the items of each incoming test slate with the saved subcategory ranker."""
    raw, output = _prepare_stream(spark, folder, "slates_test")
    ranker = load_saved_ranker(spark, folder, "subcategories")
    return jobs.scored_slates(raw, articles(spark, folder), ranker, output).catch_up()


def stream_hourly_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Track each live model's label balance, true/false positives and loss per event-time hour."""
    return jobs.hourly_model_quality(
        *_prepare_stream(spark, folder, "trial_scores")
    ).catch_up()


def _prepare_stream(
    spark: SparkSession, folder: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return the table as a streaming DataFrame and a new scratch folder for the job's output."""
    return InputTables(spark, folder).stream(table_name), scratch_folder(
        spark, "stream"
    )
