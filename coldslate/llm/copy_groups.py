"""Approximate deduplication, so that exact and near duplicates count once in word statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id, pmod

from coldslate.functions.batches import from_matrix, splitmix64_mix
from coldslate.llm.arrays import sizes_to_offsets
from coldslate.llm.frames import map_values
from coldslate.llm.words import Words, ngram_hashes
from coldslate.operators.joins import join_table
from coldslate.runtime import write_scratch_table

# LSH band keys per text, MinHash values per key, and words per n-gram. With these settings, a near
# duplicate with 3% of its words changed shares no key with the original about once in 10,000 times.
KEYS, VALUES_PER_KEY, GRAM_WORDS = 10, 3, 3


def deduplicate_similar_texts(df: DataFrame, within: str) -> DataFrame:
    """Return the ``text`` and ``within`` columns of one row per group of similar texts.

    Among rows with the same ``within`` value, a text is kept if it ranks first in all its LSH buckets.
    No pairs are compared, so this is suitable for statistics but does not replace a similarity join.
    """
    indexed_df = df.select("text", within, monotonically_increasing_id().alias("row"))
    indexed_df = write_scratch_table(indexed_df, "texts")
    band_keys = explode(
        map_values(col("text"), lambda: _compute_similarity_keys, "array<bigint>")
    ).alias("key")
    hashed_df = indexed_df.select(within, F.hash("text").alias("draw"), "row", "text")
    # Pack the text hash and row id into one number so the minimum can be found without a sort.
    bucket_min_df = (
        hashed_df.select("*", band_keys)
        .groupBy(within, "key")
        .agg(
            F.min(col("draw").cast("decimal(10, 0)") * 2**62 + col("row")).alias(
                "first"
            )
        )
    )
    representatives = (
        bucket_min_df.groupBy("first").count().filter(col("count") == KEYS)
    )
    representatives = representatives.select(
        pmod("first", lit(2**62)).cast("long").alias("row")
    )
    deduplicated_df = join_table(
        indexed_df,
        write_scratch_table(representatives, "leaders"),
        ["row"],
        "semi",
        salt_by="row",
    )
    return deduplicated_df.drop("row")


def _compute_similarity_keys(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    ngrams = ngram_hashes(words.hashes(), words.places(), GRAM_WORDS)
    has_words = words.counts > 0
    starts = sizes_to_offsets(words.counts)[:-1][has_words]
    keys = np.tile(np.arange(KEYS, dtype=np.uint64), (len(texts), 1))
    for i, multiplier in enumerate(
        splitmix64_mix(np.arange(1, KEYS * VALUES_PER_KEY + 1)) | 1
    ):
        keys[has_words, i % KEYS] += splitmix64_mix(
            np.minimum.reduceat(ngrams * multiplier, starts)
        )
    return from_matrix(keys.view(np.int64))
