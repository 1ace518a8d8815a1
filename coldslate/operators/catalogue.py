"""Operators over the item catalogue, which has one row per ``item_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    struct,
    when,
)

from coldslate.defaults import TARGET_CATEGORY
from coldslate.operators.ordering import number_rows

VOCABULARIES = ("item", "category", "subcategory")


def main_catalogue(catalogue: DataFrame, category: str = TARGET_CATEGORY) -> DataFrame:
    """Return the recommendable items, whose category exactly matches the target."""
    return catalogue.filter(col("category") == category)


def split_catalogue(
    catalogue: DataFrame, category: str = TARGET_CATEGORY
) -> dict[str, DataFrame]:
    """Return the ``main`` catalogue and the full ``auxiliary`` catalogue used for side data."""
    return {"main": main_catalogue(catalogue, category), "auxiliary": catalogue}


def build_vocabularies(
    catalogue: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Build ``(vocabulary, token, ord)`` rows, indexing each vocabulary from 0 in code point order.

    ``item`` holds the ids of the main catalogue; ``category`` and ``subcategory`` hold the
    values of all items.
    """
    items = catalogue.withColumn(
        "item", when(col("category") == category, col("item_id"))
    )
    distinct_tokens = (
        items.unpivot([], list(VOCABULARIES), "vocabulary", "token").dropna().distinct()
    )
    return _index_tokens(distinct_tokens)


def learn_vocabularies(slates: DataFrame, min_slates: int = 1) -> DataFrame:
    """Build vocabularies from tokens that occur in at least ``min_slates`` prepared slates."""
    sequences = slates.selectExpr(
        "concat(history, impressions.item_id) AS item",
        "history_all_categories AS category",
        "history_all_subcategories AS subcategory",
    ).unpivot([], list(VOCABULARIES), "vocabulary", "tokens")
    tokens = sequences.select(
        "vocabulary", explode(array_distinct("tokens")).alias("token")
    )
    frequent = (
        tokens.groupBy("vocabulary", "token").count().filter(col("count") >= min_slates)
    )
    return _index_tokens(frequent)


def _index_tokens(distinct_tokens: DataFrame) -> DataFrame:
    indexed = number_rows(distinct_tokens, ["vocabulary"], ["token"])
    return indexed.select("vocabulary", "token", col("row_no").alias("ord"))


def merge_delivery(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalogue, replacing whole rows, and add an ``outcome`` column."""
    fields = [name for name in catalogue.columns if name != "item_id"]
    existing = catalogue.select("item_id", struct(*fields).alias("old"))
    incoming = updates.select("item_id", struct(*fields).alias("new"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(incoming, "item_id", "full").select(
        "item_id", outcome.alias("outcome"), coalesce("new", "old").alias("winner")
    )
    return merged.select("item_id", "outcome", "winner.*")
