"""Corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coldslate.llm.bpe import Tokenizer, read_ranks
from coldslate.llm.jaccard import drop_near_duplicates
from coldslate.llm.mixing import mix_corpus
from coldslate.llm.quality import drop_low_quality, fit_quality_model
from coldslate.llm.queries import read_table
from coldslate.llm.suffixes import remove_repeated_text
from coldslate.runtime import write_scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and drop those it rejects.

    Rows are classified independently, regardless of id. Null and blank texts are dropped.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8).

    Rows with the same id are reduced to one. Rows with a null id are kept without comparison.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of 100 bytes or more, keeping the first, and update ``n_chars``.

    Rows with the same id are treated as one document. Rows with a null id keep their full text.
    """
    deduped_df = remove_repeated_text(docs, min_bytes=100)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-empty documents, downweighting large sources, languages and topics.

    Proportions have a 0.5% tolerance so that a few outliers do not force downsampling of the rest.
    Topics are learned unless a ``topic`` column exists, and token counts are always recomputed.
    Sampling is keyed on id: rows with the same id are sampled together, and null ids are dropped.
    """
    return mix_corpus(docs, shortfall=0.005)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's packed ``token_ids`` and ``n_tokens``."""
    return Tokenizer(spark, read_ranks()).encode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
