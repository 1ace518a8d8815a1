"""Queries that encode slates as model inputs."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.operators import encoding
from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.design_matrix import ALL_BLOCKS, SparseEncoder
from coldslate.plans.inputs import (
    articles,
    load_prepared_slates,
    load_raw_slates,
    load_saved_ranker,
)
from coldslate.ranking import scoring
from coldslate.runtime import scratch_folder


def build_sparse_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the examples of both splits as sparse vectors using the same saved encoder."""
    path = scratch_folder(spark, "encoder")
    SparseEncoder(build_vocabularies(articles(spark, folder)), ALL_BLOCKS).save(path)
    return (
        SparseEncoder.load(spark, path)
        .transform(load_prepared_slates(spark, folder))
        .drop("item_id")
    )


def multi_hot_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot encode raw test histories and impressions over the target item vocabulary."""
    vocabularies = build_vocabularies(articles(spark, folder))
    return encoding.encode_multi_hot(
        load_raw_slates(spark, folder, "test"), vocabularies
    )


def category_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each slate's user history as category and subcategory count vectors."""
    vocabularies = build_vocabularies(articles(spark, folder))
    return encoding.count_vectors(load_prepared_slates(spark, folder), vocabularies)


def user_subcategory_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for each train user's subcategories."""
    return encoding.subcategory_tfidf(load_prepared_slates(spark, folder, "train"))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode raw test slates as integer IDs for embedding lookups."""
    catalogue = articles(spark, folder)
    raw_slates = load_raw_slates(spark, folder, "test")
    return encoding.encode_tokens(raw_slates, catalogue, build_vocabularies(catalogue))


def pool_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved subcategory ranker's pooled input embeddings for each test example."""
    ranker = load_saved_ranker(spark, folder, "subcategories")
    return scoring.pool_embeddings(load_prepared_slates(spark, folder, "test"), ranker)
