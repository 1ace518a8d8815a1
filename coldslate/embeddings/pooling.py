"""Build user vectors by mean-pooling the normalised item vectors of each reading history."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, coalesce, col, isnotnull
from pyspark.sql.types import StructType

from coldslate.defaults import EMBEDDING_DIM
from coldslate.functions.batches import ArrowColumn, flatten, from_matrix, sum_rows
from coldslate.functions.text import tokens
from coldslate.functions.vectors import is_non_zero, unit, zeros
from coldslate.operators.lookup import Lookup, VectorSlice, add_with_vectors
from coldslate.operators.popularity import drop_long_tail, item_popularity
from coldslate.runtime import checkpoint


def look_up_vectors(
    items: DataFrame, vectors: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Add ``has_vector`` and each item's ``embedding``, defaulting to a zero vector."""
    joined = items.join(
        vectors.selectExpr("item_id", "embedding AS found"), "item_id", "left"
    )
    return joined.select(
        *items.columns,
        isnotnull("found").alias("has_vector"),
        coalesce("found", zeros(width)).alias("embedding"),
    )


def get_popular_item_vectors(
    slates: DataFrame,
    catalogue: DataFrame,
    vectors: DataFrame,
    is_deduplicated: bool = False,
) -> DataFrame:
    """Return each split's catalogue items outside the long tail, with category, count and vector."""
    popular = drop_long_tail(catalogue, item_popularity(slates, is_deduplicated))
    return look_up_vectors(
        popular.select("split", "item_id", "category", "occurrences"), vectors
    )


def with_user_vectors(
    slates: DataFrame,
    item_vectors: DataFrame,
    history_col: str = "history_all",
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Replace the array column ``history_col`` with ``known_items`` and ``user_embedding``.

    The embedding is the mean of the L2-normalised item vectors, including repeated items. Missing
    and zero vectors are skipped; if none remain, the embedding is a zero vector.
    """
    return _mean_pool(
        slates,
        history_col,
        _normalise_with_count(item_vectors, "item_id"),
        width,
        "known_items",
    )


def with_title_vectors(
    slates: DataFrame,
    catalogue: DataFrame,
    word_vectors: DataFrame,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Like :func:`with_user_vectors`, but pool the history's title words and add ``known_words``.

    Word vectors are pre-aggregated per title and then summed per slate, which avoids exploding
    slates into words.
    """
    titles = catalogue.select(
        col("item_id").alias("token"), tokens("title").alias("words")
    )

    def sum_word_vectors(
        batch: pa.Table, vectors: Mapping[str, VectorSlice]
    ) -> pa.Table:
        return pa.table(
            {
                "vector": from_matrix(
                    _sum_known_vectors(batch["words"], vectors["words"])
                )
            }
        )

    lookups = {
        "words": Lookup(
            _normalise_with_count(word_vectors, "word"), width + 1, col("words")
        )
    }
    added_schema = StructType.fromDDL("vector array<double>")
    sums = checkpoint(
        add_with_vectors(
            titles, lookups, sum_word_vectors, added_schema, drop=["words"]
        )
    )
    return _mean_pool(slates, "history_all", sums, width, "known_words")


def _normalise_with_count(vectors: DataFrame, key_col: str) -> DataFrame:
    """L2-normalise non-zero vectors and append a 1, so the last element of a sum is the count."""
    return vectors.filter(is_non_zero("embedding")).select(
        col(key_col).alias("token"),
        array_append(unit("embedding"), 1.0).alias("vector"),
    )


def _mean_pool(
    df: DataFrame, column: str, sums: DataFrame, width: int, count_col: str
) -> DataFrame:
    def pool_batch(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        totals = _sum_known_vectors(batch[column], vectors[column])
        counts = totals[:, -1]
        means = totals[:, :-1] / np.maximum(counts, 1)[:, None]
        return pa.table(
            {count_col: counts, "user_embedding": from_matrix(np.float32(means))}
        )

    added_schema = StructType.fromDDL(f"{count_col} int, user_embedding array<float>")
    lookups = {column: Lookup(sums, width + 1, col(column))}
    return add_with_vectors(df, lookups, pool_batch, added_schema, drop=[column])


def _sum_known_vectors(sequences: ArrowColumn, vectors: VectorSlice) -> np.ndarray:
    elements, row_ids = flatten(sequences)
    vector_idx = vectors.locate(elements)
    is_known = vector_idx >= 0
    return sum_rows(
        vectors.matrix, vector_idx[is_known], row_ids[is_known], len(sequences)
    )
